SELECT month, phone, count(*) AS topups, sum(amount)::DECIMAL(28, 2) AS amount,
       sum(amount)::DOUBLE / count(*) AS avg_amount
FROM topups
GROUP BY month, phone
