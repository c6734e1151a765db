SELECT day, count(*) AS orders FROM recharges GROUP BY day
