SELECT hour, count(*) AS orders, sum(amount)::DECIMAL(28, 2) AS amount FROM recharges GROUP BY hour
