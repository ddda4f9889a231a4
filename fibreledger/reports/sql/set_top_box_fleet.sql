WITH holdings AS (
    SELECT feed, brand_ds, customer_id, deco_model, mes,
           count(*) OVER (PARTITION BY feed, brand_ds, customer_id, mes) AS models
    FROM (SELECT DISTINCT * EXCLUDE (data_day_dt), date_trunc('month', data_day_dt)::DATE AS mes FROM {{tv_readings}})
    WHERE brand_ds IS NOT NULL
),
earlier AS (
    SELECT * EXCLUDE (models) REPLACE ((mes + INTERVAL 1 MONTH)::DATE AS mes), true AS held_before FROM holdings
)
SELECT feed, brand_ds, deco_model, mes, count(models) AS customers, count(*) - count(held_before) AS gained,
       count(*) - count(models) AS dropped, count(*) FILTER (models > 1) AS with_other_model
FROM holdings FULL JOIN earlier USING (feed, brand_ds, customer_id, deco_model, mes)
WHERE mes <= (SELECT current_month FROM run)
GROUP BY feed, brand_ds, deco_model, mes
