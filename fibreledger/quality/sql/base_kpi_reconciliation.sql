WITH base AS (
    SELECT DISTINCT brand_ds, mes, customer_id, service_id, true AS in_base FROM {{qualifying_snapshots}}
),
indicators AS (
    SELECT DISTINCT brand_ds, date_trunc('month', period)::DATE AS mes, customer_id, service_id, true AS in_kpi
    FROM {{services_in_force}} JOIN brands USING (brand_ds) JOIN run ON period <= end_day
)
SELECT brand_ds, mes, count(*) FILTER (in_base AND in_kpi) AS in_both, count(*) - count(in_kpi) AS base_only,
       count(*) - count(in_base) AS kpi_only, in_both / count(*) AS agreement
FROM base FULL JOIN indicators USING (brand_ds, mes, customer_id, service_id)
WHERE customer_id IS NOT NULL AND service_id IS NOT NULL
GROUP BY brand_ds, mes
