WITH cutoff AS (SELECT DATE '2024-12-07' AS day)
SELECT * FROM {{portfolios_as_arrived}}
