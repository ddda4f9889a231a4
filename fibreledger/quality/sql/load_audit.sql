SELECT brand_group, count(mes) AS registros_insertados, start_day AS periodo_inicio, end_day AS periodo_fin
FROM (SELECT DISTINCT brand_group FROM brands) LEFT JOIN {{monthly_portfolios}} USING (brand_group), run
GROUP BY ALL
