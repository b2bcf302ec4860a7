SELECT country, energy_type, year, installed_capacity_mw,
       round(CAST((installed_capacity_mw - lag(installed_capacity_mw) OVER w) * 100.0
                  / nullif(lag(installed_capacity_mw) OVER w, 0) AS DECIMAL(38,10)), 2)::DOUBLE AS growth_pct
FROM @silver_energy@ AS s
WINDOW w AS (PARTITION BY country, energy_type ORDER BY year)
