WITH indicators AS (
    SELECT upper(fix_access.provisioning_code) AS line_code, kpi, period FROM service_kpis WHERE service_type = 'FIX'
),
ended AS (SELECT line_code, max(period) AS ended_on FROM indicators WHERE kpi = 'churn' GROUP BY line_code)
SELECT feed, line_code, ended_on, count(DISTINCT day) AS days_seen, max(day) AS last_day
FROM ended JOIN {{line_readings}} USING (line_code)
WHERE day > ended_on + 14
  AND NOT EXISTS (FROM indicators i
                  WHERE i.line_code = ended.line_code AND kpi IN ('adds', 'eop') AND period > ended_on)
GROUP BY ALL
