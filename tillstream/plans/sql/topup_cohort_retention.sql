WITH cohorts AS (
    SELECT phone, min(month) AS cohort, min(real_month) AS joined,
           count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM topups
    WHERE real_month IS NOT NULL
    GROUP BY phone
)
SELECT cohort, date_diff('month', joined, real_month)::INT AS months_since,
       count(DISTINCT phone) AS phones, cohort_size,
       count(DISTINCT phone) / cohort_size AS retention, sum(amount)::DECIMAL(28, 2) AS amount
FROM topups JOIN cohorts USING (phone)
WHERE real_month IS NOT NULL
GROUP BY cohort, months_since, cohort_size
