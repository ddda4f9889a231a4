SELECT * FROM customer_base SEMI JOIN brands USING (brand_ds)
