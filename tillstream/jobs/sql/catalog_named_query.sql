SELECT day, region_name, count(*) AS users,
       count(*) FILTER (list_has_all(actions, ['view'])) AS viewers,
       count(*) FILTER (list_has_all(actions, ['view', 'add_to_cart'])) AS shoppers,
       count(*) FILTER (list_has_all(actions, ['view', 'add_to_cart', 'pay'])) AS payers
FROM (
    SELECT logged_at::DATE AS day, region_name, user_id, list(action_type) AS actions
    FROM activity_log
    WHERE user_id IS NOT NULL AND logged_at IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
