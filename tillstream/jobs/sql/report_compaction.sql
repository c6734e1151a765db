SELECT hour, count(DISTINCT time_bucket(INTERVAL 3 SECONDS, arrived_at)) AS partial_rows,
       count(*) AS orders, sum(amount)::DECIMAL(28, 2) AS amount
FROM recharges
GROUP BY hour
