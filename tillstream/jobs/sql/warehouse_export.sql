SELECT logged_at::DATE AS day, region_name, count(*) AS views, count(DISTINCT user_id) AS users,
       count(DISTINCT page_path) AS pages
FROM activity_log
WHERE action_type = 'view'
GROUP BY ALL
