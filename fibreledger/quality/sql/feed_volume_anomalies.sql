WITH volumes AS (
    SELECT source_table, brand_ds, data_day, count(*) AS readings
    FROM {{dated_rows}}
    WHERE source_table NOT IN ('customer_base', 'service_kpis') AND brand_ds IN (SELECT brand_ds FROM brands)
    GROUP BY ALL
),
weeks AS (
    SELECT s.source_table, s.brand_ds, s.data_day,
           max(coalesce(readings, 0)) FILTER (days_back = 0) AS row_count,
           quantile_disc(coalesce(readings, 0), 0.5) FILTER (days_back > 0) AS baseline
    FROM (SELECT * FROM (SELECT DISTINCT source_table, brand_ds FROM volumes), {{calendar}}, range(8) r(days_back)) s
    LEFT JOIN volumes v ON v.source_table = s.source_table AND v.brand_ds = s.brand_ds
                       AND v.data_day = s.data_day - days_back::INTEGER
    GROUP BY ALL
)
SELECT *, if(row_count < baseline, 'low', 'high') AS direction
FROM weeks
WHERE baseline >= 2 AND 2 * abs(row_count - baseline) > baseline
