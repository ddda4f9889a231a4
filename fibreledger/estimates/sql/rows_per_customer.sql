SELECT source_table, brand_ds, customer_id, count(*) AS customer_rows,
       sum(count(*)) OVER (PARTITION BY source_table)::BIGINT AS table_rows
FROM {{dated_rows}}
GROUP BY source_table, brand_ds, customer_id
