SELECT count(*) AS orders, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
       count(*) FILTER (success = 1) AS successes
FROM recharges
