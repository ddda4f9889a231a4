WITH portfolio AS {{keyed_portfolio}},
losses AS (
    SELECT p.mes, p.router_model_id, p.device_type2 IS NOT NULL AS has_box, count(*) AS services,
           count(*) - count(n.pk) AS lost
    FROM portfolio p
    JOIN run ON p.mes < current_month
    LEFT JOIN portfolio n ON n.pk = p.pk AND n.mes = p.mes + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, lost / services AS loss_rate,
       loss_rate * sum(services) OVER (PARTITION BY mes) / nullif(sum(lost) OVER (PARTITION BY mes), 0) AS lift
FROM losses
