SELECT * EXCLUDE (brand_group) FROM {{monthly_portfolios}}
