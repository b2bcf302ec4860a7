WITH c AS (
    SELECT 'stocks' AS dataset, 'rejected_rows' AS check_name, count(*) AS checked,
           count(*) - count_if(close IS NOT NULL AND NOT isnan(close) AND coalesce(volume, 0) > 0) AS failing FROM quotes
    UNION ALL SELECT 'esg', 'rejected_rows', count(*), count_if(total_esg_risk_score IS NULL OR isnan(total_esg_risk_score)) FROM esg_scores
    UNION ALL SELECT 'energy', 'rejected_rows', count(*),
           count_if(capacity_mw IS NULL OR isnan(capacity_mw) OR generation_gwh IS NULL OR isnan(generation_gwh)) FROM energy_capacity
    UNION ALL SELECT 'stocks', 'missing_keys', count(*), count_if(date IS NULL OR ticker IS NULL) FROM @silver_quotes@ AS s
    UNION ALL SELECT 'esg', 'missing_keys', count(*), count_if(ticker IS NULL OR last_processing_date IS NULL) FROM @silver_esg@ AS s
    UNION ALL SELECT 'energy', 'missing_keys', count(*), count_if(country IS NULL OR year IS NULL OR energy_type IS NULL) FROM @silver_energy@ AS s
    UNION ALL SELECT 'stocks', 'out_of_range', count(*), count_if(close < low OR close > high) FROM @silver_quotes@ AS s
    UNION ALL SELECT 'esg', 'out_of_range', count(*), count_if(total_esg_risk_score NOT BETWEEN 15 AND 45) FROM @silver_esg@ AS s
    UNION ALL SELECT 'energy', 'out_of_range', count(*), count_if(capacity_factor NOT BETWEEN 0.05 AND 0.95) FROM @silver_energy@ AS s
), p AS (
    SELECT *, CASE WHEN checked > 0 THEN CAST(round(CAST(failing AS DECIMAL(20, 8)) * 100 / checked, 2) AS DOUBLE) END AS failing_pct FROM c
)
SELECT *, coalesce(failing_pct <= 2, false) AS passed, bool_and(coalesce(failing_pct <= 2, false)) OVER (PARTITION BY dataset) AS published FROM p
