SELECT province, category, count(*) AS sales, sum(amount)::BIGINT AS amount,
       count(DISTINCT ip) AS buyers
FROM located_sales
GROUP BY CUBE (province, category)
HAVING count(*) > 0
