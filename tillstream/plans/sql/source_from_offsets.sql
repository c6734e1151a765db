SELECT feed, topic, partition_id, msg_offset, msg_key, payload
FROM all_messages JOIN group_offsets USING (topic, partition_id)
WHERE group_name = 'audit' AND msg_offset >= until_offset
