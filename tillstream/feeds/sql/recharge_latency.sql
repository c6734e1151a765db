SELECT topic, partition_id, msg_offset, request_id, latency_ms FROM recharges
