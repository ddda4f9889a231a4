SELECT * EXCLUDE (brand_group) FROM {{histories_after_daily_run}}
