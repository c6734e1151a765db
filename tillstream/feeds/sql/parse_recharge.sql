SELECT topic, partition_id, msg_offset, service_name, result_code, cents AS fee,
       province_code, request_id, notify_time, status
FROM parsed_recharges
