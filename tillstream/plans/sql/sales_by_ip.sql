SELECT ip, sum(amount)::BIGINT AS amount FROM shop_sales GROUP BY ip
