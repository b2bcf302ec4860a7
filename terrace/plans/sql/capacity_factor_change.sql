WITH yearly AS (
    SELECT year, round(CAST(avg(capacity_factor) AS DECIMAL(38,10)), 3)::DOUBLE AS f
    FROM @silver_energy@ AS s
    GROUP BY year
)
SELECT min(year) AS first_year, max(year) AS last_year,
       arg_min(f, year) AS first_avg_factor, arg_max(f, year) AS last_avg_factor,
       round(CAST(arg_max(f, year) AS DECIMAL(20,8)) - CAST(arg_min(f, year) AS DECIMAL(20,8)), 3)::DOUBLE AS change
FROM yearly
