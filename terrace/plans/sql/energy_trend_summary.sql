WITH totals AS (
    SELECT country, year,
           round(sum(CAST(installed_capacity_mw AS DECIMAL(20,8))), 2)::DOUBLE AS total_capacity_mw,
           round(sum(CAST(generation_gwh AS DECIMAL(20,8))), 2)::DOUBLE AS total_generation_gwh,
           round(CAST(avg(capacity_factor) AS DECIMAL(38,10)), 3)::DOUBLE AS avg_capacity_factor,
           count(energy_type) AS energy_type_count
    FROM @silver_energy@ AS s
    GROUP BY country, year
)
SELECT country, year, total_capacity_mw, total_generation_gwh, avg_capacity_factor, energy_type_count,
       round(CAST((total_capacity_mw - lag(total_capacity_mw) OVER w) * 100.0
                  / nullif(lag(total_capacity_mw) OVER w, 0) AS DECIMAL(38,10)), 2)::DOUBLE AS capacity_growth_pct
FROM totals
WINDOW w AS (PARTITION BY country ORDER BY year)
