WITH sent AS (
    SELECT 'recharge' AS feed, arrived_at, try_strptime(notify_time, '%Y%m%d%H%M%S%g') AS sent_at
    FROM recharges
    WHERE regexp_full_match(notify_time, '\d{17}') AND notify_time NOT LIKE '0000%'
    UNION ALL SELECT 'order', arrived_at, real_time FROM shop_sales
    UNION ALL SELECT 'topup', arrived_at, real_time FROM topups
),
counted AS (
    SELECT feed,
           list_min([
               grace FOR grace IN [60, 600, 1800, 3600, 21600, 86400, 259200, 604800]
               IF arrived_at <= sent_at + to_seconds(grace)
           ]) AS grace_seconds,
           count(*) AS records
    FROM sent
    WHERE sent_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT *,
       sum(records) OVER (PARTITION BY feed ORDER BY grace_seconds NULLS LAST)
           / sum(records) OVER (PARTITION BY feed) AS covered_share
FROM counted
