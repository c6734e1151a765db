SELECT topic, partition_id, msg_offset, date_text, repaired_day AS day
FROM parsed_topups
WHERE date_text IS NOT NULL
