WITH daily AS (
    SELECT pk, snapshot_day, plan_id, monthly_fee, dense_rank() OVER (ORDER BY snapshot_day) AS day_number,
           snapshot_day = max(snapshot_day) OVER () AS is_last
    FROM {{qualifying_snapshots}}
    WHERE pk IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY pk, snapshot_day
                                   ORDER BY loaded_at DESC, plan_id DESC, monthly_fee DESC)
),
flagged AS (
    SELECT *, lag(day_number) OVER w IS DISTINCT FROM day_number - 1 OR lag(plan_id) OVER w IS DISTINCT FROM plan_id
              OR lag(monthly_fee) OVER w IS DISTINCT FROM monthly_fee AS begins
    FROM daily
    WINDOW w AS (PARTITION BY pk ORDER BY day_number)
)
SELECT pk, min(snapshot_day) AS valid_from, max(snapshot_day) AS valid_to, plan_id, monthly_fee,
       count(*) AS snapshot_days, bool_or(is_last) AS is_current
FROM (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY pk ORDER BY day_number) AS range_number FROM flagged)
GROUP BY pk, range_number, plan_id, monthly_fee
