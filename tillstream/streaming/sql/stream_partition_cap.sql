SELECT feed, topic, partition_id, place // 300 AS batch_id, min(msg_offset) AS first_offset,
       max(msg_offset) + 1 AS until_offset, count(*) AS messages,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, topic, partition_id ORDER BY msg_offset) - 1 AS place
    FROM (SELECT DISTINCT * FROM all_messages)
)
GROUP BY ALL
