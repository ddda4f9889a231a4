SELECT source_table, date_trunc('month', data_day)::DATE AS mes,
       list_sort(list(floor((epoch(loaded_at) - epoch(data_day)) / 60))) AS delays
FROM {{dated_rows}}
WHERE data_day IS NOT NULL
GROUP BY ALL
