SELECT reject_reason, count(*) AS rejects FROM parsed_topups WHERE reject_reason NOTNULL GROUP BY ALL
