SELECT left(order_time, 8) AS day, category, count(*) AS sales, sum(amount)::BIGINT AS amount,
       CASE WHEN bool_and(source = 'file') THEN 'kept'
            WHEN bool_and(source = 'topic') THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM order_lines
WHERE reject_reason IS NULL
GROUP BY 1, 2
