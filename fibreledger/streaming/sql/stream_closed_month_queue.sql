SELECT brand_ds, mes, count(*) FILTER (NOT late) AS timely_rows, count(*) FILTER (late) AS late_rows,
       count(DISTINCT pk) FILTER (late) AS late_keys, max(loaded_at) FILTER (late) AS last_late_load
FROM (SELECT *, make_timestamp(epoch_us(loaded_at))::DATE > last_day(mes) AS late FROM {{qualifying_snapshots}})
GROUP BY brand_ds, mes
