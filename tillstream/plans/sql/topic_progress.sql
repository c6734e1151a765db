SELECT feed, topic, partition_id,
       min(msg_offset) AS first_offset, max(msg_offset) + 1 AS until_offset,
       count(DISTINCT msg_offset) AS messages, count(*) AS deliveries
FROM all_messages
GROUP BY ALL
