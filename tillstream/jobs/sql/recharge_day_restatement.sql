SELECT day, province,
       count(*) FILTER (NOT late) AS closed_orders,
       coalesce(sum(amount) FILTER (NOT late), 0)::DECIMAL(28, 2) AS closed_amount,
       count(*) AS final_orders,
       sum(amount)::DECIMAL(28, 2) AS final_amount,
       bool_or(late) AS restated
FROM (SELECT *, arrived_at::DATE > real_day AS late FROM recharges WHERE real_day IS NOT NULL)
GROUP BY day, province
