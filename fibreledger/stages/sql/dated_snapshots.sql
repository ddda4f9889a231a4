-- Every snapshot with the day that it names, or null.
SELECT *,
       CASE WHEN fecha_datos BETWEEN 10000000 AND 99999999
            THEN try_strptime(fecha_datos::VARCHAR, '%Y%m%d')::DATE END AS snapshot_day
FROM customer_base
