SELECT fecha_datos, count(*) AS row_count, snapshot_day FROM {{dated_snapshots}} GROUP BY ALL
