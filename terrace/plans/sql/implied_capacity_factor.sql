SELECT country, year, energy_type, capacity_factor,
       generation_gwh * 1000 / nullif(installed_capacity_mw * 8760, 0) AS implied_capacity_factor
FROM @silver_energy@ AS s
