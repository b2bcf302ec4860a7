SELECT 'quotes' AS dataset, count(*) AS row_count FROM quotes
UNION ALL SELECT 'esg_scores', count(*) FROM esg_scores
UNION ALL SELECT 'energy_capacity', count(*) FROM energy_capacity
