SELECT unnest(generate_series(start_day, end_day, INTERVAL 1 DAY))::DATE AS data_day FROM run
