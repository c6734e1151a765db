SELECT topic, partition_id, count(*) AS messages, count(amount) AS sales,
       coalesce(sum(amount), 0)::BIGINT AS amount, max(msg_offset) + 1 AS until_offset
FROM order_lines
WHERE source = 'topic'
GROUP BY topic, partition_id
