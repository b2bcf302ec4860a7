SELECT ticker, count(*) FILTER (WHERE golden_cross) AS cross_count
FROM @quotes_moving_avg@ AS g
GROUP BY ticker
UNION ALL
SELECT NULL AS ticker, count(*) FILTER (WHERE golden_cross) AS cross_count
FROM @quotes_moving_avg@ AS g
