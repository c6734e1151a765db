SELECT floor(msg_offset / 300)::BIGINT AS batch_id, province,
       count(*) AS orders, sum(success)::BIGINT AS successes,
       round(CAST(CAST(successes / orders * 100 AS VARCHAR) AS DECIMAL(38, 20)), 1)::DOUBLE
           AS success_rate
FROM recharges
GROUP BY 1, 2
