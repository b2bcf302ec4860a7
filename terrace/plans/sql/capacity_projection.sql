WITH g AS (
    SELECT country, year, technology_type,
           base_capacity * country_factor * pow(1 + growth_rate, year - 2014) AS cap,
           least(greatest(capacity_factor, 0.05), 0.95) AS f
    FROM @dimension_grid@ AS d
)
SELECT country, year, technology_type,
       round(CAST(CAST(cap AS VARCHAR) AS DECIMAL(38,17)), 2)::DOUBLE AS capacity_mw,
       round(CAST(CAST(cap * f * 8760 / 1000 AS VARCHAR) AS DECIMAL(38,17)), 2)::DOUBLE AS generation_gwh,
       round(CAST(CAST(f AS VARCHAR) AS DECIMAL(38,17)), 3)::DOUBLE AS capacity_factor
FROM g
