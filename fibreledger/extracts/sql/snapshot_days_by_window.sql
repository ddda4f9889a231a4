SELECT d.*,
       CASE WHEN snapshot_day > end_day THEN 'after_end'
            WHEN snapshot_day < start_day THEN 'before_start'
            WHEN snapshot_day >= current_month THEN 'current_month'
            WHEN snapshot_day IS NOT NULL THEN 'closed_month'
            ELSE 'undated' END AS place
FROM {{snapshot_days}} d, run
