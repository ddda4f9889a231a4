WITH portfolio AS {{keyed_portfolio}},
usual AS (
    SELECT brand_ds, plan_id, mes, monthly_fee AS usual_fee
    FROM portfolio
    WHERE monthly_fee > 0
    GROUP BY brand_ds, plan_id, mes, monthly_fee
    QUALIFY row_number() OVER (PARTITION BY brand_ds, plan_id, mes ORDER BY count(*) DESC, monthly_fee) = 1
)
SELECT pk, mes, brand_ds, plan_id, monthly_fee, usual_fee, if(monthly_fee < 0, 'negative', 'inflated') AS fault
FROM portfolio LEFT JOIN usual USING (brand_ds, plan_id, mes)
WHERE monthly_fee < 0 OR monthly_fee >= 10 * usual_fee
