WITH candidates AS (
    SELECT 0::BIGINT AS gap_start UNION SELECT ip_end + 1 FROM ip_ranges WHERE ip_end < 4294967295
),
openings AS (
    SELECT gap_start FROM candidates
    EXCEPT
    SELECT gap_start FROM candidates JOIN ip_ranges ON gap_start BETWEEN ip_start AND ip_end
),
gaps AS (
    SELECT gap_start, coalesce(ip_start - 1, 4294967295) AS gap_end
    FROM openings ASOF LEFT JOIN ip_ranges ON gap_start < ip_start
)
SELECT gap_start, gap_end, count(ip_num) AS sales, count(DISTINCT ip_num) AS addresses,
       coalesce(sum(amount), 0)::BIGINT AS amount
FROM gaps LEFT JOIN shop_sales ON ip_num BETWEEN gap_start AND gap_end
GROUP BY gap_start, gap_end
