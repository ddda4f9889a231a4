SELECT feed, line_code,
       upper(trim(s.brand_ds, ' ')) AS service_brand, upper(trim(s.customer_id, ' ')) AS service_customer,
       upper(trim(r.brand_ds, ' ')) AS router_brand, upper(trim(r.customer_id, ' ')) AS router_customer,
       min(day) AS first_day, max(day) AS last_day
FROM {{services_in_force}} s
JOIN {{line_readings}} r ON line_code = upper(provisioning_code)
WHERE s.brand_ds || s.customer_id || r.brand_ds || r.customer_id IS NOT NULL
  AND (service_brand <> router_brand OR service_customer <> router_customer)
GROUP BY ALL
