WITH events AS (
    SELECT DISTINCT kpi, brand_ds, service_id, period, fix_access.gescal37 AS dwelling
    FROM service_kpis
    WHERE service_type = 'FIX' AND brand_ds IS NOT NULL AND service_id IS NOT NULL AND period IS NOT NULL
      AND dwelling <> ''
),
successors AS (
    SELECT date_trunc('month', e.period)::DATE AS mes, e.brand_ds AS from_brand, b.brand_ds AS to_brand,
           b.period - e.period AS gap
    FROM events e
    LEFT JOIN events b ON b.kpi = 'adds' AND b.dwelling = e.dwelling AND b.service_id <> e.service_id
                      AND b.period BETWEEN e.period AND e.period + 30
    WHERE e.kpi = 'churn'
    QUALIFY 1 = row_number() OVER (PARTITION BY e.brand_ds, e.service_id, e.period, e.dwelling
                                   ORDER BY b.period, b.brand_ds)
)
SELECT mes, from_brand, to_brand, count(*) AS endings, avg(gap) AS mean_gap_days
FROM successors
GROUP BY ALL
