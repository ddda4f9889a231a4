SELECT * EXCLUDE (iua)
FROM (SELECT brand_ds, customer_id, phone_nm, service_id AS service_id_semantic, account_id AS account_id_semantic,
             unnest(fix_access)
      FROM service_kpis)
