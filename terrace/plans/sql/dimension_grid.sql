SELECT c.country, t.technology_type, y.year, c.country_factor, t.base_capacity, t.growth_rate, t.capacity_factor
FROM countries AS c, technologies AS t, (SELECT CAST(range AS BIGINT) AS year FROM range(2014, 2026)) AS y
