SELECT s.* EXCLUDE (snapshot_day) FROM {{dated_snapshots}} s JOIN run ON snapshot_day BETWEEN start_day AND end_day
