SELECT day, sum(fee)::DECIMAL(28, 2) AS recharge_amount, sum(paid)::DECIMAL(28, 2) AS topup_amount,
       sum(price)::BIGINT AS sales_amount
FROM (
    SELECT real_day AS day, amount AS fee FROM recharges
    UNION ALL BY NAME
    SELECT try_strptime(day, '%Y-%m-%d')::DATE AS day, amount AS paid
    FROM topups WHERE regexp_full_match(day, '\d{4}-\d\d-\d\d')
    UNION ALL BY NAME
    SELECT try_strptime(left(order_time, 8), '%Y%m%d')::DATE AS day, amount AS price
    FROM shop_sales WHERE regexp_matches(order_time, '^\d{8}')
)
WHERE day >= DATE '0001-01-01'
GROUP BY day
