SELECT * FROM service_kpis
