SELECT 'bronze' AS layer, 'stocks_raw' AS table_name, (SELECT count(*) FROM quotes) AS row_count, 'present' AS status
UNION ALL SELECT 'bronze', 'esg_raw', (SELECT count(*) FROM esg_scores), 'present'
UNION ALL SELECT 'bronze', 'energy_raw', (SELECT count(*) FROM energy_capacity), 'present'
UNION ALL SELECT 'silver', 'stocks_clean', (SELECT count(*) FROM @silver_quotes@ AS s), 'present'
UNION ALL SELECT 'silver', 'esg_clean', (SELECT count(*) FROM @silver_esg@ AS s), 'present'
UNION ALL SELECT 'silver', 'energy_clean', (SELECT count(*) FROM @silver_energy@ AS s), 'present'
UNION ALL SELECT 'gold', 'stocks_moving_avg', (SELECT count(*) FROM @quotes_moving_avg@ AS s), 'present'
UNION ALL SELECT 'gold', 'esg_sector_summary', (SELECT count(*) FROM @esg_sector_summary@ AS s), 'present'
UNION ALL SELECT 'gold', 'energy_trend_summary', (SELECT count(*) FROM @energy_trend_summary@ AS s), 'present'
UNION ALL SELECT 'gold', 'portfolio_risk_profile', (SELECT count(*) FROM @portfolio_risk_profile@ AS s), 'present'
