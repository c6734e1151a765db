SELECT province, result_code, count(*) AS failures,
       count(*) / sum(count(*)) OVER (PARTITION BY province) AS share,
       row_number() OVER (PARTITION BY province ORDER BY count(*) DESC, result_code)::INT
           AS position
FROM recharges
WHERE success = 0
GROUP BY province, result_code
