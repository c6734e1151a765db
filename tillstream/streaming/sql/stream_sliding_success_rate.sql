SELECT window_start, province, count(*) AS orders, sum(success)::BIGINT AS successes,
       sum(success) / count(*) AS success_share
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTES, real_time) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start,
           province, success
    FROM recharges
    WHERE real_time IS NOT NULL
)
GROUP BY ALL
