WITH watched AS (
    SELECT group_name, topic, partition_id FROM group_offsets
    UNION
    SELECT group_name, topic, partition_id
    FROM (SELECT DISTINCT group_name, topic FROM group_offsets)
    JOIN (SELECT DISTINCT topic, partition_id FROM all_messages) USING (topic)
)
SELECT group_name, topic, partition_id,
       until_offset AS saved_offset,
       max(msg_offset) + 1 AS end_offset,
       count(DISTINCT msg_offset) FILTER (coalesce(msg_offset >= until_offset, true)) AS unread,
       min(arrived_at) FILTER (coalesce(msg_offset >= until_offset, true)) AS oldest_unread_at
FROM watched
LEFT JOIN group_offsets USING (group_name, topic, partition_id)
LEFT JOIN all_messages USING (topic, partition_id)
GROUP BY group_name, topic, partition_id, until_offset
