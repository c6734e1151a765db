WITH paced AS (
    SELECT ip, real_time, amount,
           real_time - lag(real_time) OVER (PARTITION BY ip ORDER BY real_time)
               > INTERVAL 30 MINUTES AS after_pause
    FROM shop_sales
    WHERE real_time IS NOT NULL
)
SELECT ip, min(real_time) AS session_start, max(real_time) AS session_end, count(*) AS sales,
       sum(amount)::BIGINT AS amount
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ip ORDER BY real_time) AS pauses
    FROM paced
)
GROUP BY ip, pauses
