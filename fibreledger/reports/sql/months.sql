SELECT unnest(generate_series(first_month, current_month, INTERVAL 1 MONTH))::DATE AS mes FROM run
