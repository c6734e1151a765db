SELECT day,
       count(*) AS orders,
       count(DISTINCT (topic, partition_id, msg_offset)) AS messages,
       count(DISTINCT payload) AS payloads,
       count(DISTINCT request_id) AS requests,
       sum(amount)::DECIMAL(28, 2) AS amount,
       (sum(amount) FILTER (nth = 1))::DECIMAL(28, 2) AS distinct_amount
FROM (SELECT *, row_number() OVER (PARTITION BY payload) AS nth FROM recharges)
GROUP BY day
