SELECT t.* FROM tv_krtv t JOIN run ON data_day_dt BETWEEN start_day AND end_day
