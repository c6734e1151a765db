SELECT repaired_day AS day, count(*) AS topups, sum(amount)::DECIMAL(28, 2) AS amount,
       count(*) FILTER (NOT starts_with(date_text, repaired_day)) AS repaired,
       coalesce(sum(amount) FILTER (NOT starts_with(date_text, repaired_day)), 0)::DECIMAL(28, 2)
           AS repaired_amount
FROM parsed_topups
WHERE phone IS NOT NULL AND amount IS NOT NULL
GROUP BY repaired_day
