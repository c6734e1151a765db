WITH sorted AS (
    SELECT day, province, count(*) AS orders,
           count(*) FILTER (latency_ms >= 0) AS timed,
           list(latency_ms ORDER BY latency_ms) FILTER (latency_ms >= 0) AS latencies
    FROM recharges
    GROUP BY day, province
)
SELECT day, province, orders, timed,
       list_avg(latencies) AS avg_ms,
       latencies[(50 * timed + 99) // 100] AS p50_ms,
       latencies[(95 * timed + 99) // 100] AS p95_ms,
       latencies[(99 * timed + 99) // 100] AS p99_ms,
       latencies[timed] AS max_ms
FROM sorted
