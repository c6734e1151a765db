WITH entries AS (
    SELECT user_id, logged_at AS entered_at, region_name
    FROM activity_log
    WHERE action_type = 'view' AND user_id NOTNULL AND logged_at NOTNULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY logged_at, region_name NULLS LAST) = 1
),
carts AS (
    SELECT *, (SELECT min(logged_at) FROM activity_log a WHERE a.user_id = e.user_id
               AND action_type = 'add_to_cart' AND logged_at > entered_at) AS carted_at
    FROM entries e
),
payments AS (
    SELECT *, (SELECT min(logged_at) FROM activity_log a WHERE a.user_id = c.user_id
               AND action_type = 'pay' AND logged_at > carted_at) AS paid_at
    FROM carts c
)
SELECT entered_at::DATE AS entry_day, region_name, count(*) AS viewers, count(carted_at) AS carted,
       count(paid_at) AS paid,
       avg((epoch_us(paid_at) - epoch_us(entered_at)) / 1e6) AS avg_seconds_to_pay
FROM payments
GROUP BY ALL
