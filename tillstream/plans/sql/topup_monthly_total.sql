SELECT month, phone, sum(trunc(exact_money)::BIGINT)::BIGINT AS amount
FROM topups
GROUP BY month, phone
