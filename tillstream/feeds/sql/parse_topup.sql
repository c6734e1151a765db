SELECT topic, partition_id, msg_offset, phone, amount, day, month, reject_reason FROM topups
UNION ALL BY NAME
SELECT topic, partition_id, msg_offset, reject_reason FROM parsed_topups WHERE reject_reason NOTNULL
