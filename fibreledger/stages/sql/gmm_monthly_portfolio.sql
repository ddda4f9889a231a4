SELECT * EXCLUDE (brand_group) FROM {{monthly_portfolios}} WHERE brand_group = 'gmm'
