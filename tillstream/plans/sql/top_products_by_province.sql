SELECT province,
       row_number() OVER (PARTITION BY province ORDER BY sum(amount) DESC, category, product)::INT
           AS position,
       category, product, count(*) AS sales, sum(amount)::BIGINT AS amount
FROM located_sales
GROUP BY province, category, product
QUALIFY position <= 10
