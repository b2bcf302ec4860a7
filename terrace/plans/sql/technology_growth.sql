WITH yearly AS (
    SELECT energy_type, year, sum(CAST(installed_capacity_mw AS DECIMAL(20,8))) AS capacity
    FROM @silver_energy@ AS s
    GROUP BY energy_type, year
), ends AS (
    SELECT energy_type, min(year) AS first_year, max(year) AS last_year,
           arg_min(capacity, year) AS first_capacity, arg_max(capacity, year) AS last_capacity
    FROM yearly GROUP BY energy_type
)
SELECT energy_type, first_year, last_year,
       first_capacity::DOUBLE AS first_capacity_mw, last_capacity::DOUBLE AS last_capacity_mw,
       round(CAST((last_capacity - first_capacity) * 100.0 / nullif(first_capacity, 0) AS DECIMAL(38,10)), 2)::DOUBLE
           AS growth_pct
FROM ends
