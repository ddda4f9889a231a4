WITH feeds AS (
    SELECT unnest(['customer_base', 'service_kpis', 'routers_gmm', 'routers_krtv', 'tv_gmm', 'tv_krtv']) AS source_table
),
delivered AS (
    SELECT source_table, data_day, json_array(brand_ds, customer_id, details) AS content,
           make_timestamp(epoch_us(loaded_at))::DATE - data_day AS delay
    FROM {{dated_rows}}
)
SELECT source_table, data_day, count(content) AS row_count, count(content) - count(DISTINCT content) AS repeated_rows,
       count(*) FILTER (delay > 3) AS late_rows, max(delay)::INTEGER AS max_delay_days
FROM (SELECT * FROM feeds, {{calendar}})
LEFT JOIN delivered USING (source_table, data_day)
GROUP BY source_table, data_day
