SELECT p.* FROM {{monthly_portfolios}} p JOIN run ON mes = current_month
