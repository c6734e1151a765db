SELECT day, sum(amount)::DECIMAL(28, 2) AS amount FROM topups GROUP BY day
