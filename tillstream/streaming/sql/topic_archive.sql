SELECT feed, topic, arrived_at::DATE AS arrival_day, count(*) AS messages,
       count(*) - count(payload) AS null_payloads,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM (SELECT DISTINCT * FROM all_messages)
GROUP BY ALL
