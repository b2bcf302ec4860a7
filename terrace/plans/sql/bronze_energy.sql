SELECT country, year, technology_type,
       CASE WHEN isnan(capacity_mw) THEN NULL ELSE capacity_mw END AS capacity_mw,
       CASE WHEN isnan(generation_gwh) THEN NULL ELSE generation_gwh END AS generation_gwh,
       CASE WHEN isnan(capacity_factor) THEN NULL ELSE capacity_factor END AS capacity_factor,
       'global_trends_csv' AS source
FROM energy_capacity
