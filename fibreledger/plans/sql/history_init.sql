SELECT * REPLACE (if(brand_group = 'gmm', rows_at_end, 0) AS rows_at_end) FROM {{history_sizes}}
