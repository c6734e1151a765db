WITH grid AS (
    SELECT real_day + to_hours(unnest(range(24))) AS real_hour
    FROM (SELECT DISTINCT real_day FROM recharges WHERE real_hour IS NOT NULL)
),
series AS (
    SELECT real_hour, count(amount) AS orders, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM grid LEFT JOIN recharges USING (real_hour)
    GROUP BY real_hour
)
SELECT strftime(t.real_hour, '%Y%m%d%H') AS hour, t.orders, t.amount,
       sum(t.amount) OVER (PARTITION BY t.real_hour::DATE ORDER BY t.real_hour)::DECIMAL(28, 2)
           AS running_amount,
       y.orders AS orders_day_before
FROM series t
LEFT JOIN series y ON y.real_hour = t.real_hour - INTERVAL 24 HOURS
