WITH e AS (
    SELECT country, energy_type, year, installed_capacity_mw AS c, generation_gwh AS g FROM @silver_energy@ AS s WHERE energy_type IS NOT NULL
), y AS (
    SELECT country, energy_type, unnest(range(min(year), max(year) + 1)) AS year FROM e GROUP BY country, energy_type
)
SELECT y.country, y.energy_type, y.year,
       CASE WHEN a.year = y.year THEN a.c ELSE a.c + (b.c - a.c) * (y.year - a.year) / (b.year - a.year) END AS installed_capacity_mw,
       CASE WHEN a.year = y.year THEN a.g ELSE a.g + (b.g - a.g) * (y.year - a.year) / (b.year - a.year) END AS generation_gwh,
       a.year < y.year AS filled
FROM y JOIN e AS a ON a.country = y.country AND a.energy_type = y.energy_type AND a.year <= y.year
       JOIN e AS b ON b.country = y.country AND b.energy_type = y.energy_type AND b.year >= y.year
QUALIFY row_number() OVER (PARTITION BY y.country, y.energy_type, y.year ORDER BY a.year DESC, b.year) = 1
