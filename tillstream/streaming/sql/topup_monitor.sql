SELECT 'daily' AS counter, day AS field, sum(amount)::DECIMAL(28, 2) AS amount
FROM topups
GROUP BY day
UNION ALL
SELECT month, phone, sum(trunc(exact_money)::BIGINT)::DECIMAL(28, 2)
FROM topups
GROUP BY month, phone
