SELECT p.* FROM {{keyed_portfolio}} p JOIN run ON mes = current_month
