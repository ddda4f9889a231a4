SELECT * FROM {{initial_load}} WHERE mes NOT BETWEEN DATE '2024-09-15' AND DATE '2024-11-01'
