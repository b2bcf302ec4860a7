SELECT r.ticker, r.annualized_volatility_pct, r.risk_category,
       CASE WHEN r.annualized_volatility_pct IS NULL THEN NULL
            ELSE CAST(1 + (SELECT count(*) FROM @portfolio_risk_profile@ AS o
                           WHERE o.annualized_volatility_pct > r.annualized_volatility_pct) AS INTEGER) END
           AS volatility_rank
FROM @portfolio_risk_profile@ AS r
