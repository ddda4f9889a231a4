SELECT fecha_datos, brand_ds, customer_id, service_id, phone_nm, daily, billing_type, service_type, plan_id,
       monthly_fee, activation_dt, remarks, loaded_at, mes, pk
FROM {{monthly_portfolios}}
