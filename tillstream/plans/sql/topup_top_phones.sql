SELECT month,
       row_number() OVER (PARTITION BY month ORDER BY sum(amount) DESC, phone)::INT AS position,
       phone, count(*) AS topups, sum(amount)::DECIMAL(28, 2) AS amount,
       sum(sum(amount)) OVER (PARTITION BY month)::DECIMAL(28, 2) AS month_amount
FROM topups
GROUP BY month, phone
QUALIFY position <= 10
