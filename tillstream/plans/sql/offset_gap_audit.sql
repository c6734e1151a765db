SELECT feed, topic, partition_id,
       lag(msg_offset) OVER along + 1 AS first_missing,
       msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER along - 1 AS missing,
       lag(arrived_at) OVER along AS before_at,
       arrived_at AS after_at
FROM all_messages
WINDOW along AS (PARTITION BY feed, topic, partition_id ORDER BY msg_offset)
QUALIFY missing > 0
