SELECT line_code, brand_ds, brand_group AS expected_feed, count(*) AS readings, min(day) AS first_day,
       max(day) AS last_day
FROM {{line_readings}} JOIN brands USING (brand_ds)
GROUP BY line_code, brand_ds, brand_group
HAVING bool_and(feed <> brand_group)
