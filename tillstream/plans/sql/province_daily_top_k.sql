WITH ranked AS (
    SELECT day, real_day, province, count(*) AS orders, sum(success)::BIGINT AS successes,
           row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, province)::INT AS position
    FROM recharges
    WHERE real_day IS NOT NULL
    GROUP BY day, real_day, province
)
SELECT t.day, t.position, t.province, t.orders, t.successes, y.position AS previous_position
FROM ranked t
LEFT JOIN ranked y ON y.province = t.province AND y.real_day = t.real_day - 1
WHERE t.position <= 10
