SELECT brand_ds, customer_id, phone_nm, service_id, account_id, period, unnest(fix_access)
FROM service_kpis
JOIN run ON period >= start_day
WHERE kpi = 'eop' AND service_type = 'FIX'
