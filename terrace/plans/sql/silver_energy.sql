WITH typed AS (
    SELECT country, year, technology_type AS energy_type,
           CASE WHEN isnan(capacity_mw) THEN NULL ELSE capacity_mw END AS capacity_mw,
           CASE WHEN isnan(generation_gwh) THEN NULL ELSE generation_gwh END AS generation_gwh,
           CASE WHEN isnan(capacity_factor) THEN NULL ELSE capacity_factor END AS capacity_factor
    FROM energy_capacity
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY country, year, energy_type
        ORDER BY capacity_mw DESC NULLS LAST, generation_gwh DESC NULLS LAST,
                 capacity_factor DESC NULLS LAST) AS rn
    FROM typed
    WHERE capacity_mw IS NOT NULL AND generation_gwh IS NOT NULL
)
SELECT country, year, energy_type,
       capacity_mw AS installed_capacity_mw, generation_gwh, capacity_factor,
       round(CAST(capacity_factor AS DECIMAL(20,8)) * 100, 2)::DOUBLE AS capacity_utilization_pct,
       round(CAST(generation_gwh * 1000 / nullif(capacity_mw, 0) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_generation_mwh_per_mw,
       CASE WHEN energy_type IN ('Solar PV', 'Onshore Wind', 'Offshore Wind', 'Concentrated Solar')
            THEN 'Variable' ELSE 'Dispatchable' END AS renewable_type_group
FROM ranked
WHERE rn = 1
