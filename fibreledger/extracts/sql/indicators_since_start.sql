SELECT k.* FROM service_kpis k JOIN run ON period >= start_day
