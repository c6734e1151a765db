SELECT row_number() OVER (ORDER BY orders DESC, province)::INT AS position,
       province, orders, successes::BIGINT AS successes,
       round(CAST(CAST(successes / orders * 100 AS VARCHAR) AS DECIMAL(38, 20)), 1)::DOUBLE
           AS success_rate
FROM (SELECT province, count(*) AS orders, sum(success) AS successes FROM recharges GROUP BY 1)
