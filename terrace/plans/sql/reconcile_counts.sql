WITH c AS (
    SELECT 'stocks' AS dataset, (SELECT count(*) FROM quotes) AS rows_in, (SELECT count(*) FROM @silver_quotes@ AS s) AS rows_out
    UNION ALL
    SELECT 'esg', (SELECT count(*) FROM esg_scores), (SELECT count(*) FROM @silver_esg@ AS s)
    UNION ALL
    SELECT 'energy', (SELECT count(*) FROM energy_capacity), (SELECT count(*) FROM @silver_energy@ AS s)
)
SELECT dataset, rows_in, rows_out, rows_in - rows_out AS rows_lost,
       round(CAST((rows_in - rows_out) * 100.0 / nullif(rows_in, 0) AS DECIMAL(38,10)), 2)::DOUBLE AS lost_pct,
       CASE WHEN rows_out > 0 AND rows_out <= rows_in THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
