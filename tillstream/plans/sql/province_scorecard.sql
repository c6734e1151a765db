SELECT province,
       count(fee) AS recharge_orders, coalesce(sum(fee), 0)::DECIMAL(28, 2) AS recharge_amount,
       count(price) AS sales, coalesce(sum(price), 0)::BIGINT AS sales_amount
FROM (
    SELECT province, amount AS fee FROM recharges
    UNION ALL BY NAME SELECT province, amount AS price FROM located_sales
)
GROUP BY province
