WITH running AS (
    SELECT phone, month, arrived_at AS alerted_at, count(*) OVER so_far AS topups,
           (sum(amount) OVER so_far)::DECIMAL(28, 2) AS amount
    FROM (SELECT DISTINCT ON (topic, partition_id, msg_offset) * FROM topups)
    WINDOW so_far AS (
        PARTITION BY phone, month ORDER BY arrived_at, topic, partition_id, msg_offset
    )
)
SELECT * FROM running
WHERE amount > 500
QUALIFY row_number() OVER (PARTITION BY phone, month ORDER BY topups) = 1
