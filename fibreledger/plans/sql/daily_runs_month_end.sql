WITH loads AS (
    (WITH cutoff AS (SELECT DATE '2024-11-29' AS day)
     SELECT 1 AS load_number, * FROM {{portfolios_as_arrived}})
    UNION ALL
    (WITH cutoff AS (SELECT DATE '2024-11-30' AS day)
     SELECT 2, * FROM {{portfolios_as_arrived}} WHERE mes = DATE '2024-11-01')
    UNION ALL
    (WITH cutoff AS (SELECT DATE '2024-12-01' AS day)
     SELECT 3, * FROM {{portfolios_as_arrived}} WHERE mes = DATE '2024-12-01')
)
SELECT * EXCLUDE (brand_group) FROM {{upserted_histories}}
