WITH states AS (
    SELECT brand_ds, customer_id, service_id, snapshot_day, phone_nm, billing_type, plan_id,
           json_array(phone_nm, billing_type, plan_id) AS state
    FROM {{dated_snapshots}}
    WHERE daily AND snapshot_day IS NOT NULL AND brand_ds || customer_id || service_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY brand_ds, customer_id, service_id, snapshot_day
                                   ORDER BY loaded_at DESC, phone_nm DESC, billing_type DESC, plan_id DESC)
),
steps AS (
    SELECT snapshot_day, lead(snapshot_day) OVER (ORDER BY snapshot_day) AS next_day FROM states GROUP BY snapshot_day
),
earlier AS (
    SELECT brand_ds, customer_id, service_id, next_day AS snapshot_day, state AS old_state
    FROM states JOIN steps USING (snapshot_day)
)
SELECT brand_ds, customer_id, service_id, snapshot_day,
       CASE WHEN old_state IS NULL THEN 'insert' WHEN state IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       phone_nm, billing_type, plan_id
FROM states FULL JOIN earlier USING (brand_ds, customer_id, service_id, snapshot_day)
WHERE snapshot_day IN (SELECT next_day FROM steps) AND state IS DISTINCT FROM old_state
