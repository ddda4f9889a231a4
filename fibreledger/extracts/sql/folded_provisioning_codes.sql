SELECT service_id, fix_access.provisioning_code, upper(fix_access.provisioning_code) AS line_code FROM service_kpis
