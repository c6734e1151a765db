SELECT report, period, province, measure, value::DECIMAL(28, 2) AS value
FROM (
    SELECT 'overview', NULL, NULL, 'amount', coalesce(sum(amount), 0) FROM recharges
    UNION ALL SELECT 'overview', NULL, NULL, 'orders', count(*) FROM recharges
    UNION ALL SELECT 'overview', NULL, NULL, 'successes', count(nullif(success, 0)) FROM recharges
    UNION ALL SELECT 'daily', day, NULL, 'orders', count(*) FROM recharges GROUP BY day
    UNION ALL SELECT 'hourly', hour, NULL, 'orders', count(*) FROM recharges GROUP BY hour
    UNION ALL SELECT 'hourly', hour, NULL, 'amount', sum(amount) FROM recharges GROUP BY hour
    UNION ALL SELECT 'provinces', NULL, province, 'orders', count(*) FROM recharges GROUP BY 3
    UNION ALL
    SELECT 'provinces', NULL, province, 'success_rate',
           round(CAST(CAST(sum(success) / count(*) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 1)
               ::DECIMAL(28, 2)
    FROM recharges GROUP BY province
    UNION ALL
    SELECT 'failures', hour, province, 'failures', count(*) FILTER (success = 0)
    FROM recharges GROUP BY hour, province
) AS figures (report, period, province, measure, value)
