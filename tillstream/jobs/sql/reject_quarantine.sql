WITH marked AS (
    SELECT feed, arrived_at, nullif(nullif(status, 'order'), 'other_service') AS reason
    FROM parsed_recharges
    UNION ALL SELECT feed, arrived_at, reject_reason FROM parsed_topups
    UNION ALL SELECT 'order', arrived_at, reject_reason FROM order_lines WHERE source = 'topic'
),
counted AS (
    SELECT feed, arrived_at::DATE AS arrival_day, reason, count(*) AS rejects
    FROM marked
    GROUP BY ALL
)
SELECT *, sum(rejects) OVER (PARTITION BY feed, arrival_day)::BIGINT AS messages,
       rejects / messages AS share
FROM counted
QUALIFY reason IS NOT NULL
