WITH marked AS (
    SELECT left(order_time, 10) AS hour, amount,
           date_trunc('hour', real_time) + INTERVAL 70 MINUTES AS closes_at,
           coalesce(max(real_time) OVER earlier >= closes_at, false) AS late
    FROM shop_sales
    WHERE real_time IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY topic, partition_id ORDER BY msg_offset
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT hour,
       count(*) FILTER (NOT late) AS sales,
       coalesce(sum(amount) FILTER (NOT late), 0)::BIGINT AS amount,
       count(*) FILTER (late) AS late_sales,
       coalesce(sum(amount) FILTER (late), 0)::BIGINT AS late_amount
FROM marked
GROUP BY hour
