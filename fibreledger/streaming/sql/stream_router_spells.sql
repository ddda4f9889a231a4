WITH days AS (
    SELECT feed, line_code, day, day - lag(day) OVER (PARTITION BY feed, line_code ORDER BY day) AS gap
    FROM {{line_readings}}
    GROUP BY feed, line_code, day
)
SELECT feed, line_code, min(day) AS first_day, max(day) AS last_day, count(*) AS days_seen
FROM (SELECT *, sum(if(gap > 14, 1, 0)) OVER (PARTITION BY feed, line_code ORDER BY day) AS spell FROM days)
GROUP BY feed, line_code, spell
