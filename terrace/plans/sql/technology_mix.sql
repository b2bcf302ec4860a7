SELECT country, year, energy_type, installed_capacity_mw,
       round(CAST(installed_capacity_mw * 100.0
                  / nullif(sum(CAST(installed_capacity_mw AS DECIMAL(20,8))) OVER (PARTITION BY country, year), 0)
                  AS DECIMAL(38,10)), 2)::DOUBLE AS share_pct
FROM @silver_energy@ AS s
