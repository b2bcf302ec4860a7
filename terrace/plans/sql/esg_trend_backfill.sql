WITH q AS (
    SELECT CAST(last_day(s + INTERVAL 2 MONTH) AS DATE) AS quarter_end
    FROM generate_series(DATE '2014-01-01', DATE '2025-10-01', INTERVAL 3 MONTH) AS t(s)
), qr AS (
    SELECT quarter_end, min(quarter_end) OVER () AS first_q, max(quarter_end) OVER () AS last_q
    FROM q WHERE quarter_end BETWEEN DATE '2014-01-01' AND DATE '2025-12-31'
), rows AS (
    SELECT b.*, qr.quarter_end,
           CASE WHEN qr.last_q = qr.first_q THEN 0.0
                ELSE (qr.quarter_end - qr.first_q) / (qr.last_q - qr.first_q) END AS elapsed,
           coalesce(b.improvement, 0.0) AS impr
    FROM @baseline_lookup@ AS b, qr
)
SELECT company_name, ticker, sector,
       round(CAST(CAST(least(greatest(base_total - 1.0 * elapsed * impr, 15.0), 45.0) AS VARCHAR) AS DECIMAL(38,17)), 2)::DOUBLE
           AS total_esg_risk_score,
       round(CAST(CAST(least(greatest(base_environmental - 0.35 * elapsed * impr, 5.0), 20.0) AS VARCHAR) AS DECIMAL(38,17)), 2)::DOUBLE
           AS environmental_risk,
       round(CAST(CAST(least(greatest(base_social - 0.3 * elapsed * impr, 5.0), 15.0) AS VARCHAR) AS DECIMAL(38,17)), 2)::DOUBLE
           AS social_risk,
       round(CAST(CAST(least(greatest(base_governance - 0.35 * elapsed * impr, 5.0), 15.0) AS VARCHAR) AS DECIMAL(38,17)), 2)::DOUBLE
           AS governance_risk,
       CAST(least(greatest(base_controversy, 0), 5) AS BIGINT) AS controversy_score,
       strftime(quarter_end, '%Y-%m-%d') AS last_processing_date
FROM rows
