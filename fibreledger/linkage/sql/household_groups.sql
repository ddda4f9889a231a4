WITH RECURSIVE traits AS (
    SELECT DISTINCT {'brand_ds': brand_ds, 'customer_id': customer_id} AS customer, trait, value
    FROM (SELECT brand_ds, customer_id, 'phone' AS trait, phone_nm AS value FROM service_kpis
          UNION ALL
          SELECT brand_ds, customer_id, 'dwelling', fix_access.gescal37 FROM service_kpis
          UNION ALL
          SELECT brand_ds, customer_id, 'identity', identity_ds FROM routers_gmm)
    WHERE brand_ds IS NOT NULL AND customer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.customer, b.customer AS other
    FROM traits a JOIN traits b USING (trait, value)
    WHERE value <> ''
),
reachable(customer, other) AS (
    SELECT customer, customer FROM traits
    UNION
    SELECT r.customer, l.other FROM reachable r JOIN links l ON l.customer = r.other
)
SELECT member.brand_ds, member.customer_id, smallest.brand_ds AS household_brand,
       smallest.customer_id AS household_customer, members, brands
FROM (SELECT customer AS member, min(other) AS smallest, count(*) AS members, count(DISTINCT other.brand_ds) AS brands
      FROM reachable
      GROUP BY customer)
