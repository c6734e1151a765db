WITH readings AS (
    SELECT topic, partition_id, until_offset,
           lag(until_offset) OVER (PARTITION BY topic, partition_id ORDER BY saved_at, until_offset)
               AS from_offset
    FROM saved_offsets
    WHERE group_name = 'recharge-report'
),
counted AS (
    SELECT hour, amount,
           (SELECT count(*) FROM readings r
            WHERE r.topic = o.topic AND r.partition_id = o.partition_id
              AND msg_offset < until_offset AND coalesce(msg_offset >= from_offset, true)) AS times
    FROM (SELECT DISTINCT topic, partition_id, msg_offset, hour, amount FROM recharges) o
)
SELECT hour, sum(times)::BIGINT AS counted_orders,
       sum(times * amount::DECIMAL(28, 2))::DECIMAL(28, 2) AS counted_amount,
       sum(greatest(times - 1, 0))::BIGINT AS excess_orders,
       sum(greatest(times - 1, 0) * amount::DECIMAL(28, 2))::DECIMAL(28, 2) AS excess_amount,
       count(*) FILTER (times = 0) AS unread_orders
FROM counted
GROUP BY hour
