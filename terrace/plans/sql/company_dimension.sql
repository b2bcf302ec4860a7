SELECT ticker,
       arg_max(company_name, coalesce(last_processing_date, DATE '0001-01-01')) AS company_name,
       arg_max(sector, coalesce(last_processing_date, DATE '0001-01-01')) AS sector,
       min(last_processing_date) AS first_assessed,
       max(last_processing_date) AS last_assessed,
       count(*) AS assessments
FROM @silver_esg@ AS s
GROUP BY ticker
