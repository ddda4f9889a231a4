WITH RECURSIVE states AS (
    SELECT feed, line_code, date_trunc('month', day)::DATE AS mes, mes = current_month AS is_current,
           arg_max(model, day) AS model
    FROM {{daily_models}} JOIN run ON day <= last_day(end_day)
    GROUP BY feed, line_code, mes, current_month
),
moves AS (
    SELECT a.feed, a.model, b.model AS next_model,
           count(*) / sum(count(*)) OVER (PARTITION BY a.feed, a.model) AS chance
    FROM states a
    JOIN states b ON b.feed = a.feed AND b.line_code = a.line_code AND b.mes = a.mes + INTERVAL 1 MONTH
    GROUP BY a.feed, a.model, b.model
),
models AS (SELECT feed, model, count(*) FILTER (is_current)::DOUBLE AS lines FROM states GROUP BY ALL),
projected(feed, model, months_ahead, lines) AS (
    SELECT feed, model, 0, lines FROM models
    UNION ALL
    SELECT feed, coalesce(next_model, model), months_ahead + 1, sum(lines * coalesce(chance, 1))
    FROM projected LEFT JOIN moves USING (feed, model)
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT feed, model, months_ahead, coalesce(lines, 0) AS expected_lines
FROM (SELECT feed, model, unnest(range(13))::INTEGER AS months_ahead FROM models)
LEFT JOIN projected USING (feed, model, months_ahead)
