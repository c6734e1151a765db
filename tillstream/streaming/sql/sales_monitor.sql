SELECT counter, field, sum(amount)::BIGINT AS amount
FROM (
    SELECT 'total' AS counter, 'total' AS field, amount FROM shop_sales
    UNION ALL SELECT 'category', category, amount FROM shop_sales
    UNION ALL SELECT 'province', province, amount FROM located_sales
)
GROUP BY counter, field
