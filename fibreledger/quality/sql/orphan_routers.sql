SELECT feed, line_code, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days_seen,
       count(DISTINCT model) AS models
FROM {{line_readings}}
ANTI JOIN {{services_in_force}} ON upper(provisioning_code) = line_code
GROUP BY feed, line_code
