SELECT day, hour, province, count(*) AS orders, sum(success)::BIGINT AS successes,
       sum(amount)::DECIMAL(28, 2) AS amount
FROM recharges
GROUP BY ROLLUP (day, hour), ROLLUP (province)
HAVING count(*) > 0
