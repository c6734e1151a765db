WITH months AS (
    SELECT phone, month, real_month, sum(amount)::DECIMAL(28, 2) AS amount
    FROM topups
    WHERE real_month IS NOT NULL
    GROUP BY ALL
)
SELECT m.phone, m.month, m.amount, p.amount AS previous_amount,
       (m.amount - p.amount)::DECIMAL(28, 2) AS difference,
       sum(m.amount) OVER (PARTITION BY m.phone ORDER BY m.month)::DECIMAL(28, 2) AS running_amount
FROM months m
LEFT JOIN months p ON p.phone = m.phone AND p.real_month = m.real_month - INTERVAL 1 MONTH
