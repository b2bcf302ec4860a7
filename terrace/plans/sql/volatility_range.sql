SELECT count(annualized_volatility_pct) AS tickers_counted,
       min(annualized_volatility_pct) AS min_annualized_volatility_pct,
       max(annualized_volatility_pct) AS max_annualized_volatility_pct
FROM @portfolio_risk_profile@ AS r
