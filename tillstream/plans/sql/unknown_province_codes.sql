SELECT province_code, count(*) AS orders, sum(amount)::DECIMAL(28, 2) AS amount,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM recharges ANTI JOIN provinces USING (province_code)
GROUP BY province_code
