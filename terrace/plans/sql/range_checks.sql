WITH e AS (
    SELECT CASE WHEN isnan(total_esg_risk_score) THEN NULL ELSE total_esg_risk_score END AS t,
           CASE WHEN isnan(environmental_risk) THEN NULL ELSE environmental_risk END AS env,
           CASE WHEN isnan(social_risk) THEN NULL ELSE social_risk END AS soc,
           CASE WHEN isnan(governance_risk) THEN NULL ELSE governance_risk END AS gov,
           controversy_score AS con
    FROM esg_scores
), n AS (
    SELECT CASE WHEN isnan(capacity_factor) THEN NULL ELSE capacity_factor END AS f FROM energy_capacity
), q AS (
    SELECT CASE WHEN isnan(open) THEN NULL ELSE open END AS o, CASE WHEN isnan(high) THEN NULL ELSE high END AS h,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS l, CASE WHEN isnan(close) THEN NULL ELSE close END AS c,
           volume AS v
    FROM quotes
), r AS (
    SELECT 'total_score_15_45' AS rule, 'esg_scores' AS table_name, count(t) AS checked,
           count(*) FILTER (WHERE t < 15 OR t > 45) AS violations FROM e
    UNION ALL SELECT 'environmental_5_20', 'esg_scores', count(env), count(*) FILTER (WHERE env < 5 OR env > 20) FROM e
    UNION ALL SELECT 'social_5_15', 'esg_scores', count(soc), count(*) FILTER (WHERE soc < 5 OR soc > 15) FROM e
    UNION ALL SELECT 'governance_5_15', 'esg_scores', count(gov), count(*) FILTER (WHERE gov < 5 OR gov > 15) FROM e
    UNION ALL SELECT 'controversy_0_5', 'esg_scores', count(con), count(*) FILTER (WHERE con < 0 OR con > 5) FROM e
    UNION ALL SELECT 'capacity_factor_005_095', 'energy_capacity', count(f),
                     count(*) FILTER (WHERE f < 0.05 OR f > 0.95) FROM n
    UNION ALL SELECT 'close_within_low_high', 'quotes',
                     count(*) FILTER (WHERE l IS NOT NULL AND c IS NOT NULL AND h IS NOT NULL),
                     count(*) FILTER (WHERE l IS NOT NULL AND c IS NOT NULL AND h IS NOT NULL AND NOT (l <= c AND c <= h)) FROM q
    UNION ALL SELECT 'open_within_low_high', 'quotes',
                     count(*) FILTER (WHERE l IS NOT NULL AND o IS NOT NULL AND h IS NOT NULL),
                     count(*) FILTER (WHERE l IS NOT NULL AND o IS NOT NULL AND h IS NOT NULL AND NOT (l <= o AND o <= h)) FROM q
    UNION ALL SELECT 'prices_positive', 'quotes',
                     count(*) FILTER (WHERE o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL),
                     count(*) FILTER (WHERE o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL
                                      AND NOT (o > 0 AND h > 0 AND l > 0 AND c > 0)) FROM q
    UNION ALL SELECT 'volume_non_negative', 'quotes', count(v), count(*) FILTER (WHERE v < 0) FROM q
)
SELECT rule, table_name, checked, violations,
       round(CAST(violations * 100.0 / nullif(checked, 0) AS DECIMAL(38,10)), 2)::DOUBLE AS violation_pct
FROM r
