SELECT layer, count(*) AS table_count, CAST(sum(row_count) AS BIGINT) AS total_rows,
       CASE WHEN bool_and(row_count > 0) THEN 'SUCCESS' ELSE 'FAILED' END AS status
FROM @layer_inventory@ AS i
GROUP BY layer
