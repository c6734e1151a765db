SELECT logged_at::DATE AS day, page_path, count(*) AS views, count(DISTINCT user_id) AS users,
       count(*) - count(user_id) AS guest_views
FROM activity_log
WHERE action_type = 'view' AND logged_at IS NOT NULL
GROUP BY ALL
