WITH recent AS (SELECT s.* FROM {{winning_snapshots}} s JOIN run ON mes >= current_month - INTERVAL 1 MONTH)
SELECT pk, min(mes) AS mes, min(fecha_datos) AS fecha_datos, last(plan_id ORDER BY mes) AS plan_id,
       last(monthly_fee ORDER BY mes) AS monthly_fee
FROM recent
WHERE pk IS NOT NULL
GROUP BY pk
UNION ALL
SELECT pk, mes, fecha_datos, plan_id, monthly_fee FROM recent WHERE pk IS NULL
