WITH submissions AS (
    SELECT DISTINCT topic, partition_id, msg_offset, request_id, arrived_at
    FROM parsed_recharges
    WHERE service_name = 'reChargeSubmitReq' AND request_id IS NOT NULL
),
notifications AS (
    SELECT DISTINCT topic, partition_id, msg_offset, request_id, arrived_at FROM recharges
)
SELECT s.topic, s.partition_id, s.msg_offset, s.request_id,
       count(n.arrived_at) AS answers, min(n.arrived_at) AS first_answer_at
FROM submissions s
LEFT JOIN notifications n
       ON n.request_id = s.request_id
      AND abs(epoch_us(n.arrived_at) - epoch_us(s.arrived_at)) <= 30 * 60 * 1000000
GROUP BY ALL
