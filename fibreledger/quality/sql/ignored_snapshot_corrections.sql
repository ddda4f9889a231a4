SELECT pk, mes, fecha_datos, p.plan_id, p.monthly_fee, s.plan_id AS resent_plan_id, s.monthly_fee AS resent_monthly_fee,
       s.loaded_at AS resent_at
FROM {{keyed_portfolio}} p
JOIN {{qualifying_snapshots}} s USING (pk, mes, fecha_datos, brand_ds, customer_id, service_id, phone_nm)
QUALIFY row_number() OVER (PARTITION BY pk, mes ORDER BY s.loaded_at DESC, s.plan_id DESC, s.monthly_fee DESC) = 1
    AND (s.plan_id IS DISTINCT FROM p.plan_id OR s.monthly_fee IS DISTINCT FROM p.monthly_fee)
