WITH arriving AS {{daily_source}},
loads AS (
    SELECT 1 AS load_number, * FROM {{previous_histories}}
    UNION ALL
    SELECT 2, * FROM arriving
    UNION ALL
    SELECT 3, * FROM arriving
)
SELECT * EXCLUDE (brand_group) FROM {{upserted_histories}}
