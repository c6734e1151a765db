SELECT value, count(*) AS count FROM words GROUP BY value
