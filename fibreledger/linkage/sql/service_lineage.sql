WITH RECURSIVE events AS (
    SELECT service_id, kpi, period, min(period) OVER (PARTITION BY service_id) AS first_day,
           unnest(['phone ' || nullif(phone_nm, ''), 'dwelling ' || nullif(fix_access.gescal37, '')]) AS link
    FROM service_kpis
    WHERE service_type = 'FIX' AND service_id IS NOT NULL AND period IS NOT NULL
),
predecessors AS (
    SELECT b.service_id, first(a.service_id ORDER BY a.period DESC, a.service_id) AS predecessor_id
    FROM events b
    JOIN events a ON a.link = b.link AND a.first_day < b.first_day AND b.period - a.period BETWEEN 0 AND 30
    WHERE a.kpi = 'churn' AND b.kpi = 'adds'
    GROUP BY b.service_id
),
ancestors(service_id, ancestor_id, depth) AS (
    SELECT DISTINCT service_id, service_id, 0 FROM events
    UNION ALL
    SELECT a.service_id, p.predecessor_id, depth + 1
    FROM ancestors a JOIN predecessors p ON p.service_id = a.ancestor_id
)
SELECT service_id, max(ancestor_id) FILTER (depth = 1) AS predecessor_id, arg_max(ancestor_id, depth) AS root_id,
       max(depth) AS depth
FROM ancestors
GROUP BY service_id
