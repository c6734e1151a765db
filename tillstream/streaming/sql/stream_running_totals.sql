SELECT hour AS counter, province AS field, count(*) FILTER (success = 0) AS value
FROM recharges
GROUP BY ALL
