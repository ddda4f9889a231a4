-- Every service of the portfolio in every month, with its fee if it is there.
WITH portfolio AS {{keyed_portfolio}}
SELECT brand_ds, pk, mes, cohort_month, if(fecha_datos IS NULL, NULL, coalesce(monthly_fee, 0)) AS fee
FROM (SELECT * FROM (SELECT brand_ds, pk, min(mes) AS cohort_month FROM portfolio GROUP BY ALL), {{months}})
LEFT JOIN portfolio USING (brand_ds, pk, mes)
