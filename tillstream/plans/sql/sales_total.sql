SELECT coalesce(sum(amount), 0)::BIGINT AS amount FROM shop_sales
