SELECT province, sum(amount)::BIGINT AS amount FROM located_sales GROUP BY province
