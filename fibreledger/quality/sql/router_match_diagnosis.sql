WITH services AS (
    SELECT DISTINCT brand_group, brand_ds, service_id, upper(provisioning_code) AS line_code, upper(iua) AS iua
    FROM {{services_in_force}} JOIN brands USING (brand_ds)
),
readings AS (
    SELECT DISTINCT feed, upper(provcode_id) AS code, upper(iua) AS access, active_router_lg, model
    FROM (SELECT 'gmm' AS feed, router_model_id AS model, * FROM routers_gmm
          UNION ALL BY NAME
          SELECT 'krtv' AS feed, conexion_data.model AS model, * FROM routers_krtv)
    JOIN run ON data_day_dt >= start_day
),
pairs AS (
    SELECT *, code = line_code AND if(feed = 'gmm', active_router_lg, access = iua) AS is_match
    FROM services LEFT JOIN readings ON feed = brand_group AND trim(code, ' ') = trim(line_code, ' ')
)
SELECT brand_ds, service_id, line_code, iua,
       CASE WHEN line_code IS NULL THEN 'no_code'
            WHEN bool_or(is_match AND model IS NOT NULL) THEN 'matched'
            WHEN bool_or(is_match) THEN 'no_model'
            WHEN bool_or(code = line_code) THEN if(brand_group = 'gmm', 'inactive', 'iua_differs')
            WHEN count(code) > 0 THEN 'padded_code'
            ELSE 'unseen' END AS reason
FROM pairs
GROUP BY brand_group, brand_ds, service_id, line_code, iua
