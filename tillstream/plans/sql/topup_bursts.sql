WITH once AS (
    SELECT DISTINCT topic, partition_id, msg_offset, phone, real_time, amount
    FROM topups
    WHERE real_time IS NOT NULL
)
SELECT DISTINCT phone, real_time AS topup_time, count(*) OVER recent AS topups,
       (sum(amount) OVER recent)::DECIMAL(28, 2) AS amount
FROM once
WINDOW recent AS (PARTITION BY phone ORDER BY real_time RANGE INTERVAL 600 SECONDS PRECEDING)
QUALIFY count(*) OVER recent >= 3
