SELECT hour, province, count(*) FILTER (success = 0) AS failures FROM recharges GROUP BY ALL
