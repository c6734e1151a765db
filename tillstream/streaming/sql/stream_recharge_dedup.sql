SELECT hour, count(*) AS orders, sum(success)::BIGINT AS successes,
       sum(amount)::DECIMAL(28, 2) AS amount
FROM (SELECT DISTINCT payload, hour, success, amount FROM recharges)
GROUP BY hour
