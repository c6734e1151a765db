SELECT a.line_no, a.ip_start, a.ip_end, a.province, count(*) > 1 AS has_overlap
FROM ip_ranges a
JOIN ip_ranges b ON b.ip_start <= a.ip_end AND b.ip_end >= a.ip_start
GROUP BY ALL
