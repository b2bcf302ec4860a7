SELECT r.ticker, r.annualized_return_pct, r.annualized_volatility_pct, r.sharpe_ratio_proxy,
       r.risk_category AS market_risk_category,
       c.latest_date AS latest_esg_date, c.total_esg_risk_score AS latest_total_esg_risk,
       CASE WHEN c.total_esg_risk_score IS NULL THEN NULL WHEN c.total_esg_risk_score < 20 THEN 'Low'
            WHEN c.total_esg_risk_score < 30 THEN 'Medium' ELSE 'High' END AS esg_risk_category,
       CASE WHEN c.total_esg_risk_score IS NULL THEN NULL WHEN c.total_esg_risk_score < 20 THEN 'AAA'
            WHEN c.total_esg_risk_score < 25 THEN 'AA' WHEN c.total_esg_risk_score < 30 THEN 'A'
            WHEN c.total_esg_risk_score < 35 THEN 'BBB' WHEN c.total_esg_risk_score < 40 THEN 'BB'
            WHEN c.total_esg_risk_score < 45 THEN 'B' ELSE 'CCC' END AS esg_rating
FROM @portfolio_risk_profile@ AS r
LEFT JOIN @company_comparison@ AS c ON r.ticker = c.ticker
