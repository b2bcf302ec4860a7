SELECT count(*) AS rows,
       sum(CASE WHEN isnan(capacity_mw) THEN NULL ELSE capacity_mw END) AS total_capacity_mw,
       sum(CASE WHEN isnan(generation_gwh) THEN NULL ELSE generation_gwh END) AS total_generation_gwh
FROM energy_capacity
