SELECT service_id, period, fix_access.footprint_rank::VARCHAR AS footprint_rank FROM service_kpis
