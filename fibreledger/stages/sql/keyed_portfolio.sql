SELECT *, strptime(fecha_datos::VARCHAR, '%Y%m%d')::DATE AS snapshot_day
FROM {{monthly_portfolios}}
WHERE pk IS NOT NULL
