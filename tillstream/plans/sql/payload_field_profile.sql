WITH members AS (
    SELECT feed, arrived_at, member.key AS field, member.type
    FROM (SELECT *, row_number() OVER () AS message FROM json_messages WHERE doc IS NOT NULL),
         json_each(doc) AS member
    QUALIFY row_number() OVER (PARTITION BY message, member.key ORDER BY member.id DESC) = 1
)
SELECT feed, field,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(type)
            ELSE 'number' END AS json_type,
       count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM members
GROUP BY ALL
