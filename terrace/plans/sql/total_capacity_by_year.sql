SELECT year, count(*) AS countries,
       round(sum(CAST(total_capacity_mw AS DECIMAL(20,8))), 2)::DOUBLE AS total_capacity_mw
FROM @energy_trend_summary@ AS t
GROUP BY year
