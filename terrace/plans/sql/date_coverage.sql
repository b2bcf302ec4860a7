WITH o AS (
    SELECT 'stocks' AS dataset, strftime(min(date), '%Y-%m-%d') AS observed_first,
           strftime(max(date), '%Y-%m-%d') AS observed_last, '2014-01-02' AS expected_first, '2025-12-31' AS expected_last
    FROM @silver_quotes@ AS s
    UNION ALL
    SELECT 'esg', strftime(min(last_processing_date), '%Y-%m-%d'), strftime(max(last_processing_date), '%Y-%m-%d'),
           '2014-03-31', '2025-12-31'
    FROM @silver_esg@ AS s
    UNION ALL
    SELECT 'energy', lpad(CAST(min(year) AS VARCHAR), 4, '0'), lpad(CAST(max(year) AS VARCHAR), 4, '0'), '2014', '2025'
    FROM @silver_energy@ AS s
)
SELECT *, CASE WHEN coalesce(observed_first = expected_first AND observed_last = expected_last, false)
               THEN 'PASS' ELSE 'FAIL' END AS status
FROM o
