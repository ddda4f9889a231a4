-- The portfolios of the day in "cutoff", from only the rows that had arrived by then.
WITH run AS (SELECT start_day, day AS end_day FROM run, cutoff),
deadline AS (SELECT epoch(day + 1) AS seconds FROM cutoff),
customer_base AS (SELECT * FROM customer_base WHERE epoch(loaded_at) < (FROM deadline)),
service_kpis AS (SELECT * FROM service_kpis WHERE epoch(loaded_at) < (FROM deadline)),
routers_gmm AS (SELECT * FROM routers_gmm WHERE epoch(loaded_at) < (FROM deadline)),
routers_krtv AS (SELECT * FROM routers_krtv WHERE epoch(loaded_at) < (FROM deadline)),
tv_gmm AS (SELECT * FROM tv_gmm WHERE epoch(loaded_at) < (FROM deadline)),
tv_krtv AS (SELECT * FROM tv_krtv WHERE epoch(loaded_at) < (FROM deadline))
SELECT * FROM {{monthly_portfolios}}
