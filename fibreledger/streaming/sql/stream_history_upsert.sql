SELECT * FROM {{initial_load}} WHERE pk IS NOT NULL
