SELECT feed, brand_ds, data_day,
       count(DISTINCT line_code) FILTER (day = data_day) AS lines_1d,
       count(DISTINCT line_code) FILTER (day BETWEEN data_day - 6 AND data_day) AS lines_7d,
       count(DISTINCT line_code) FILTER (day BETWEEN data_day - 27 AND data_day) AS lines_28d
FROM {{line_readings}}, {{calendar}}
GROUP BY ALL
