WITH lines AS (SELECT DISTINCT feed, model, line_code, date_trunc('month', day)::DATE AS mes FROM {{line_readings}})
SELECT feed, model, m.mes, count(*) FILTER (l.mes = m.mes) AS month_lines, count(DISTINCT line_code) AS cumulative_lines
FROM (SELECT DISTINCT feed, model, mes FROM lines) m
JOIN lines l USING (feed, model)
WHERE l.mes <= m.mes
GROUP BY ALL
