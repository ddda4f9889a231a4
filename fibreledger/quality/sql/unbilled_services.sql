WITH billed AS (
    SELECT DISTINCT ltrim(service_id, '0') AS service_key, date_trunc('month', snapshot_day)::DATE AS mes
    FROM {{dated_snapshots}} JOIN run ON snapshot_day BETWEEN start_day AND end_day
),
online AS (
    SELECT s.brand_ds, ltrim(s.service_id, '0') AS service_key, date_trunc('month', period)::DATE AS mes,
           count(DISTINCT r.day) AS days_online
    FROM {{services_in_force}} s
    JOIN brands ON brands.brand_ds = s.brand_ds
    JOIN {{line_readings}} r
      ON r.line_code = upper(provisioning_code) AND date_trunc('month', r.day) = date_trunc('month', period)
    JOIN run ON period <= end_day AND r.day <= end_day
    WHERE s.service_id IS NOT NULL
    GROUP BY ALL
)
SELECT o.*, (SELECT max(b.mes) FROM billed b WHERE b.service_key = o.service_key AND b.mes < o.mes) AS last_billed_mes
FROM online o ANTI JOIN billed USING (service_key, mes)
