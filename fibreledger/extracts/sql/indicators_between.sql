SELECT * FROM service_kpis WHERE period BETWEEN DATE '2024-10-01' AND DATE '2024-11-30'
