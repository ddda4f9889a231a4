SELECT DISTINCT feed, line_code FROM {{line_readings}}
