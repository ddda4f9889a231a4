SELECT pk, mes, count(DISTINCT fecha_datos) AS snapshot_days, min(loaded_at) AS first_loaded_at,
       min(make_timestamp(epoch_us(loaded_at))::DATE - last_day(mes))::INTEGER AS days_late
FROM {{qualifying_snapshots}}
JOIN run ON mes < current_month
WHERE pk IS NOT NULL
GROUP BY pk, mes
HAVING days_late >= 1
