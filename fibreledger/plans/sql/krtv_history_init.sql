SELECT * FROM {{history_sizes}} WHERE brand_group = 'krtv'
