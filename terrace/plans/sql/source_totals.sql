WITH per AS (
    SELECT 'stocks' AS dataset, count(*) AS row_count, count(DISTINCT ticker) AS entity_count FROM quotes
    UNION ALL
    SELECT 'esg', count(*), count(DISTINCT ticker) FROM esg_scores
    UNION ALL
    SELECT 'energy', count(*), count(DISTINCT country) FROM energy_capacity
)
SELECT dataset, row_count, entity_count FROM per
UNION ALL
SELECT 'total', CAST(sum(row_count) AS BIGINT), NULL FROM per
