SELECT topic, partition_id, msg_offset, request_id, day, hour, province, amount, success
FROM recharges
