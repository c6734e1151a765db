SELECT topic, partition_id, msg_offset, order_time, ip, category, product, amount, reject_reason
FROM shop_sales
UNION ALL BY NAME
SELECT topic, partition_id, msg_offset, reject_reason
FROM order_lines
WHERE source = 'topic' AND reject_reason IS NOT NULL
