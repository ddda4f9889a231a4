SELECT DISTINCT * EXCLUDE (day) FROM {{line_readings}}
