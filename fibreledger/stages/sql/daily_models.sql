SELECT feed, line_code, day, max(model) AS model
FROM {{line_readings}}
WHERE model IS NOT NULL
GROUP BY ALL
