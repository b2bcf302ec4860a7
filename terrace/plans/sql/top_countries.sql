WITH latest AS (
    SELECT * FROM @energy_trend_summary@ AS t
    WHERE year = (SELECT max(year) FROM @energy_trend_summary@ AS t2)
)
SELECT CAST(row_number() OVER (ORDER BY total_capacity_mw DESC NULLS LAST, country) AS INTEGER) AS rank,
       country, year, total_capacity_mw
FROM latest
ORDER BY total_capacity_mw DESC NULLS LAST, country
LIMIT 3
