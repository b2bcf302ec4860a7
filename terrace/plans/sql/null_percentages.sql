WITH c AS (
SELECT 'quotes' AS table_name, 'date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE date IS NULL) AS null_count
FROM quotes
UNION ALL
SELECT 'quotes' AS table_name, 'ticker' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE ticker IS NULL) AS null_count
FROM quotes
UNION ALL
SELECT 'quotes' AS table_name, 'open' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE open IS NULL OR isnan(open)) AS null_count
FROM quotes
UNION ALL
SELECT 'quotes' AS table_name, 'high' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE high IS NULL OR isnan(high)) AS null_count
FROM quotes
UNION ALL
SELECT 'quotes' AS table_name, 'low' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE low IS NULL OR isnan(low)) AS null_count
FROM quotes
UNION ALL
SELECT 'quotes' AS table_name, 'close' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS null_count
FROM quotes
UNION ALL
SELECT 'quotes' AS table_name, 'volume' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE volume IS NULL) AS null_count
FROM quotes
UNION ALL
SELECT 'quotes' AS table_name, 'feed' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE feed IS NULL) AS null_count
FROM quotes
UNION ALL
SELECT 'quotes' AS table_name, 'batch_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE batch_id IS NULL) AS null_count
FROM quotes
UNION ALL
SELECT 'quotes' AS table_name, 'received_at' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE received_at IS NULL) AS null_count
FROM quotes
UNION ALL
SELECT 'esg_scores' AS table_name, 'company_name' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE company_name IS NULL) AS null_count
FROM esg_scores
UNION ALL
SELECT 'esg_scores' AS table_name, 'ticker' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE ticker IS NULL) AS null_count
FROM esg_scores
UNION ALL
SELECT 'esg_scores' AS table_name, 'sector' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE sector IS NULL) AS null_count
FROM esg_scores
UNION ALL
SELECT 'esg_scores' AS table_name, 'total_esg_risk_score' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE total_esg_risk_score IS NULL OR isnan(total_esg_risk_score)) AS null_count
FROM esg_scores
UNION ALL
SELECT 'esg_scores' AS table_name, 'environmental_risk' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE environmental_risk IS NULL OR isnan(environmental_risk)) AS null_count
FROM esg_scores
UNION ALL
SELECT 'esg_scores' AS table_name, 'social_risk' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE social_risk IS NULL OR isnan(social_risk)) AS null_count
FROM esg_scores
UNION ALL
SELECT 'esg_scores' AS table_name, 'governance_risk' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE governance_risk IS NULL OR isnan(governance_risk)) AS null_count
FROM esg_scores
UNION ALL
SELECT 'esg_scores' AS table_name, 'controversy_score' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE controversy_score IS NULL) AS null_count
FROM esg_scores
UNION ALL
SELECT 'esg_scores' AS table_name, 'last_processing_date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE last_processing_date IS NULL) AS null_count
FROM esg_scores
UNION ALL
SELECT 'energy_capacity' AS table_name, 'country' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE country IS NULL) AS null_count
FROM energy_capacity
UNION ALL
SELECT 'energy_capacity' AS table_name, 'year' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE year IS NULL) AS null_count
FROM energy_capacity
UNION ALL
SELECT 'energy_capacity' AS table_name, 'technology_type' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE technology_type IS NULL) AS null_count
FROM energy_capacity
UNION ALL
SELECT 'energy_capacity' AS table_name, 'capacity_mw' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE capacity_mw IS NULL OR isnan(capacity_mw)) AS null_count
FROM energy_capacity
UNION ALL
SELECT 'energy_capacity' AS table_name, 'generation_gwh' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE generation_gwh IS NULL OR isnan(generation_gwh)) AS null_count
FROM energy_capacity
UNION ALL
SELECT 'energy_capacity' AS table_name, 'capacity_factor' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE capacity_factor IS NULL OR isnan(capacity_factor)) AS null_count
FROM energy_capacity
)
SELECT table_name, column_name, row_count, null_count,
       round(CAST(null_count * 100.0 / nullif(row_count, 0) AS DECIMAL(38,10)), 2)::DOUBLE AS null_pct
FROM c
