WITH installations AS (
    SELECT DISTINCT brand_ds, service_id, period AS added_on, upper(fix_access.provisioning_code) AS line_code
    FROM service_kpis JOIN run ON period >= start_day
    WHERE service_type = 'FIX' AND kpi = 'adds' AND brand_ds || service_id || line_code IS NOT NULL
)
SELECT i.*, min(day) AS first_reading_day, min(day - added_on)::INTEGER AS days_to_online
FROM installations i
LEFT JOIN {{line_readings}} r ON r.line_code = i.line_code AND day BETWEEN added_on AND added_on + 14
GROUP BY ALL
