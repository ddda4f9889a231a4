SELECT * EXCLUDE (period) RENAME (service_id AS service_id_semantic, account_id AS account_id_semantic)
FROM {{services_in_force}}
