SELECT country, count(capacity_growth_pct) AS years_counted,
       round(CAST(avg(capacity_growth_pct) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_growth_pct
FROM @energy_trend_summary@ AS t
GROUP BY country
