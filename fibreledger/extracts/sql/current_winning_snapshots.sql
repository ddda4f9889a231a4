SELECT s.* FROM {{winning_snapshots}} s JOIN run ON mes = current_month
