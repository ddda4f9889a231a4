SELECT * EXCLUDE (snapshot_day, brand_group) FROM {{qualifying_snapshots}}
