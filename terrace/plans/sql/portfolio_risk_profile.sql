WITH stats AS (
    SELECT ticker,
           count(*) AS trading_days,
           round(CAST(CAST(avg(daily_return) AS VARCHAR) AS DECIMAL(38,17)), 4)::DOUBLE AS avg_daily_return,
           round(CAST(CAST(stddev_samp(daily_return) AS VARCHAR) AS DECIMAL(38,17)), 4)::DOUBLE AS volatility,
           round(CAST(CAST(max(daily_return) AS VARCHAR) AS DECIMAL(38,17)), 4)::DOUBLE AS max_daily_gain,
           round(CAST(CAST(min(daily_return) AS VARCHAR) AS DECIMAL(38,17)), 4)::DOUBLE AS max_daily_loss,
           CAST(round(CAST(CAST(avg(volume) AS VARCHAR) AS DECIMAL(38,17)), 0) AS BIGINT) AS avg_daily_volume,
           round(CAST(CAST(max(close) AS VARCHAR) AS DECIMAL(38,17)), 2)::DOUBLE AS max_price,
           round(CAST(CAST(min(close) AS VARCHAR) AS DECIMAL(38,17)), 2)::DOUBLE AS min_price
    FROM @silver_quotes@ AS s
    WHERE date IS NOT NULL
    GROUP BY ticker
)
SELECT *,
       CASE WHEN volatility > 0
            THEN round(CAST(CAST(avg_daily_return / volatility AS VARCHAR) AS DECIMAL(38,17)), 4)::DOUBLE
            ELSE 0.0 END AS sharpe_ratio_proxy,
       CASE WHEN volatility < 2 THEN 'Low' WHEN volatility < 4 THEN 'Medium' ELSE 'High' END AS risk_category,
       round(CAST(CAST(avg_daily_return * 252 AS VARCHAR) AS DECIMAL(38,17)), 2)::DOUBLE AS annualized_return_pct,
       round(CAST(CAST(volatility * sqrt(252) AS VARCHAR) AS DECIMAL(38,17)), 2)::DOUBLE AS annualized_volatility_pct
FROM stats
