WITH loads AS (
    SELECT 1 AS load_number, * FROM {{previous_histories}}
    UNION ALL
    SELECT 2, * FROM {{daily_source}}
)
SELECT * FROM {{upserted_histories}}
