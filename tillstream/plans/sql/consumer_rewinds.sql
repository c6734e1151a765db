SELECT group_name, topic, partition_id, saved_at AS rewound_at,
       lag(max(until_offset)) OVER (PARTITION BY group_name, topic, partition_id ORDER BY saved_at)
           AS from_offset,
       max(until_offset) AS to_offset,
       from_offset - to_offset AS offsets
FROM saved_offsets
GROUP BY group_name, topic, partition_id, saved_at
QUALIFY offsets > 0
