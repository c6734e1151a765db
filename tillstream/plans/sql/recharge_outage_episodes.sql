WITH bad AS (
    SELECT province, hour, real_hour, count(*) AS orders, sum(1 - success) AS failures
    FROM recharges
    WHERE real_hour IS NOT NULL
    GROUP BY ALL
    HAVING failures >= 3 AND 2 * failures >= orders
),
onsets AS (
    SELECT b.province, b.hour AS first_hour
    FROM bad b
    ANTI JOIN bad a ON a.province = b.province AND a.real_hour = b.real_hour - INTERVAL 1 HOUR
)
SELECT b.province, first_hour, max(hour) AS last_hour, count(*)::INT AS hours,
       sum(orders)::BIGINT AS orders, sum(failures)::BIGINT AS failures
FROM bad b
ASOF JOIN onsets o ON o.province = b.province AND b.hour >= o.first_hour
GROUP BY ALL
