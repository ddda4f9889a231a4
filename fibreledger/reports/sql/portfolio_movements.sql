SELECT brand_ds, mes, count(old_fee) AS opening,
       count(*) FILTER (mes = cohort_month) AS added,
       count(fee) FILTER (old_fee IS NULL AND mes > cohort_month) AS returned,
       count(old_fee) FILTER (fee IS NULL) AS lost,
       count(fee) AS closing,
       coalesce(sum(old_fee), 0)::DECIMAL(19, 2) AS opening_fee,
       coalesce(sum(fee) FILTER (old_fee IS NULL), 0)::DECIMAL(19, 2) AS gained_fee,
       coalesce(sum(old_fee) FILTER (fee IS NULL), 0)::DECIMAL(19, 2) AS lost_fee,
       coalesce(sum(fee - old_fee), 0)::DECIMAL(19, 2) AS repriced_fee,
       coalesce(sum(fee), 0)::DECIMAL(19, 2) AS closing_fee
FROM (SELECT *, lag(fee) OVER (PARTITION BY brand_ds, pk ORDER BY mes) AS old_fee FROM {{service_presence}})
JOIN run ON mes > first_month
GROUP BY brand_ds, mes
HAVING opening + closing > 0
