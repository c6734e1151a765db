SELECT request_id, result_code, amount, success,
       min(arrived_at) OVER (PARTITION BY request_id) AS first_arrived_at,
       arrived_at AS last_arrived_at
FROM recharges
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY arrived_at DESC, topic DESC, partition_id DESC, msg_offset DESC
) = 1
