SELECT brand_ds, cohort_month, mes, count(*) AS cohort_size, count(fee) AS present,
       count(*) FILTER (never_left) AS unbroken, present / cohort_size AS retention
FROM (SELECT *, bool_and(fee IS NOT NULL) OVER (PARTITION BY brand_ds, pk ORDER BY mes) AS never_left
      FROM {{service_presence}}
      WHERE mes >= cohort_month)
GROUP BY brand_ds, cohort_month, mes
