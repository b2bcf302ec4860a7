SELECT year, energy_type, count(*) AS rows,
       round(CAST(avg(capacity_factor) AS DECIMAL(38,10)), 3)::DOUBLE AS avg_capacity_factor
FROM @silver_energy@ AS s
GROUP BY year, energy_type
