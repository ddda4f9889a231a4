SELECT brand_ds,
       CASE WHEN snapshot_day IS NULL THEN 'no_date'
            WHEN snapshot_day NOT BETWEEN start_day AND end_day THEN 'outside_period'
            WHEN daily IS NOT TRUE THEN 'not_daily'
            WHEN billing_type IS DISTINCT FROM 'POSTPAID' THEN 'not_postpaid'
            WHEN service_type IS DISTINCT FROM 'BROADBAND' THEN 'not_broadband'
            WHEN brand_group IS NULL THEN 'unlisted_brand'
            ELSE 'qualifies' END AS outcome,
       count(*) AS row_count,
       count(DISTINCT service_id) AS services,
       count(*) / sum(count(*)) OVER (PARTITION BY brand_ds) AS share
FROM {{dated_snapshots}} LEFT JOIN brands USING (brand_ds), run
GROUP BY brand_ds, outcome
