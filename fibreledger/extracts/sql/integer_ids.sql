SELECT service_id, account_id,
       nullif(regexp_extract(service_id, '^[0-9]{1,18}$'), '')::BIGINT AS service_id_semantic,
       nullif(regexp_extract(account_id, '^[0-9]{1,18}$'), '')::BIGINT AS account_id_semantic
FROM service_kpis
