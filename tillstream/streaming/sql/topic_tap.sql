WITH starts AS (
    SELECT topic, partition_id, until_offset AS from_offset
    FROM group_offsets
    WHERE group_name = 'tap'
),
emitted AS (
    SELECT topic, partition_id, msg_offset
    FROM recharge_messages LEFT JOIN starts USING (topic, partition_id)
    WHERE msg_offset >= from_offset OR NOT EXISTS (FROM starts)
)
SELECT topic, partition_id, from_offset, count(msg_offset) AS messages,
       coalesce(max(msg_offset) + 1, from_offset) AS until_offset
FROM starts FULL JOIN emitted USING (topic, partition_id)
GROUP BY topic, partition_id, from_offset
