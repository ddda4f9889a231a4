(SELECT * FROM {{initial_load}} LIMIT 0)
UNION ALL BY NAME
SELECT * FROM {{snapshots_with_history_key}}
