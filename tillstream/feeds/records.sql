-- The business records on which all SQL definitions build.
WITH all_messages AS (
    SELECT 'recharge' AS feed, * FROM recharge_messages
    UNION ALL BY NAME SELECT 'order' AS feed, * FROM order_messages
    UNION ALL BY NAME SELECT 'topup' AS feed, * FROM topup_messages
),
json_messages AS (
    SELECT *,
           if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS doc,
           if(feed = 'recharge', doc ->> 'chargefee', doc ->> 'money') AS money_text,
           CASE WHEN regexp_full_match(money_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(trim(money_text) AS DECIMAL(38, 20)) END AS exact_money,
           TRY_CAST(exact_money AS DECIMAL(18, 2)) AS cents
    FROM all_messages
    WHERE feed <> 'order'
),
parsed_recharges AS (
    SELECT *,
           doc ->> 'serviceName' AS service_name,
           doc ->> 'bussinessRst' AS result_code,
           doc ->> 'provinceCode' AS province_code,
           doc ->> 'requestId' AS request_id,
           doc ->> 'receiveNotifyTime' AS notify_time,
           CASE WHEN doc IS NULL THEN 'bad_json'
                WHEN service_name IS NULL THEN 'missing_service'
                WHEN service_name <> 'reChargeNotifyReq' THEN 'other_service'
                WHEN result_code IS NULL THEN 'missing_result'
                WHEN result_code = '0000' AND cents IS NULL THEN 'bad_fee'
                WHEN coalesce(length(request_id), 0) < 10 THEN 'bad_request_id'
                ELSE 'order' END AS status
    FROM json_messages
    WHERE feed = 'recharge'
),
provinces AS (
    SELECT split_part(line, ' ', 1) AS province_code,
           arg_max(split_part(line, ' ', 2), line_no) AS province
    FROM province_lines
    WHERE split_part(line, ' ', 1) <> '' AND split_part(line, ' ', 2) <> ''
    GROUP BY 1
),
recharges AS (
    SELECT r.*,
           coalesce(p.province, '无') AS province,
           left(request_id, 8) AS day,
           left(request_id, 10) AS hour,
           CAST(CASE result_code WHEN '0000' THEN cents ELSE 0 END AS DECIMAL(18, 2)) AS amount,
           CASE WHEN result_code = '0000' AND exact_money <> 0 THEN 1 ELSE 0 END AS success,
           if(request_id LIKE '0000%', NULL, regexp_extract(request_id, '^\d*')) AS digits,
           CASE WHEN length(digits) >= 8
                THEN try_strptime(left(digits, 8), '%Y%m%d')::DATE END AS real_day,
           CASE WHEN length(digits) >= 10
                THEN try_strptime(left(digits, 10), '%Y%m%d%H') END AS real_hour,
           CASE WHEN length(digits) >= 14
                THEN try_strptime(left(digits, 14), '%Y%m%d%H%M%S') END AS real_time,
           CASE WHEN length(digits) >= 17
                 AND regexp_full_match(notify_time, '\d{17}') AND notify_time NOT LIKE '0000%'
                THEN epoch_ms(try_strptime(notify_time, '%Y%m%d%H%M%S%g'))
                   - epoch_ms(try_strptime(left(digits, 17), '%Y%m%d%H%M%S%g')) END AS latency_ms
    FROM parsed_recharges r
    LEFT JOIN provinces p USING (province_code)
    WHERE status = 'order'
),
parsed_topups AS (
    SELECT *,
           doc ->> 'phoneNum' AS phone,
           doc ->> 'date' AS date_text,
           cents AS amount,
           left(date_text, 10) AS day,
           left(date_text, 7) AS month,
           regexp_extract(date_text, '^(\d{4})-(\d\d?)-(\d\d?)(?:\D|$)', ['y', 'm', 'd']) AS loose,
           CASE WHEN loose['y'] BETWEEN '1600' AND '9000'
                THEN strftime(make_date(loose['y']::INT, 1, 1) + to_months(loose['m']::INT - 1)
                              + to_days(loose['d']::INT - 1), '%Y-%m-%d') END AS repaired_day,
           CASE WHEN doc IS NULL THEN 'bad_json'
                WHEN phone IS NULL THEN 'missing_phone'
                WHEN cents IS NULL THEN 'bad_money'
                WHEN coalesce(length(date_text), 0) < 10 THEN 'bad_date' END AS reject_reason
    FROM json_messages
    WHERE feed = 'topup'
),
topups AS (
    SELECT *,
           CASE WHEN regexp_full_match(month, '\d{4}-\d\d') AND month NOT LIKE '0000%'
                THEN try_strptime(month, '%Y-%m') END AS real_month,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                 AND month NOT LIKE '0000%'
                THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S') END AS real_time
    FROM parsed_topups
    WHERE reject_reason IS NULL
),
order_lines AS (
    SELECT *,
           string_split(payload, ' ') AS fields,
           fields[1] AS order_time,
           fields[2] AS ip,
           fields[3] AS category,
           fields[4] AS product,
           CASE WHEN regexp_full_match(fields[5], '[+-]?\d+')
                THEN TRY_CAST(fields[5] AS BIGINT) END AS amount,
           CASE WHEN fields[5] IS NULL THEN 'too_few_fields'
                WHEN amount IS NULL THEN 'bad_amount' END AS reject_reason
    FROM (
        SELECT 'topic' AS source, * FROM order_messages
        UNION ALL BY NAME SELECT 'file' AS source, line AS payload FROM order_log_lines
    )
),
shop_sales AS (
    SELECT *,
           CASE WHEN regexp_full_match(ip, '\d{1,3}(\.\d{1,3}){3}')
                THEN string_split(ip, '.')::BIGINT[] END AS octets,
           CASE WHEN list_max(octets) <= 255
                THEN ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4]
                END AS ip_num,
           CASE WHEN regexp_full_match(order_time, '\d{14}') AND order_time NOT LIKE '0000%'
                THEN try_strptime(order_time, '%Y%m%d%H%M%S') END AS real_time
    FROM order_lines
    WHERE source = 'topic' AND reject_reason IS NULL
),
ip_ranges AS (
    SELECT line_no,
           TRY_CAST(split_part(line, '|', 3) AS BIGINT) AS ip_start,
           TRY_CAST(split_part(line, '|', 4) AS BIGINT) AS ip_end,
           split_part(line, '|', 7) AS province
    FROM ip_range_lines
    WHERE regexp_matches(line, '^[^|]*\|[^|]*\|\d+\|\d+\|')
      AND ip_start <= ip_end AND ip_end <= 4294967295 AND province <> ''
),
located_sales AS (
    SELECT s.*, coalesce(owners.province, '查找失败') AS province
    FROM shop_sales s
    LEFT JOIN (
        SELECT ip_num, arg_min(province, line_no) AS province
        FROM (SELECT DISTINCT ip_num FROM shop_sales)
        JOIN ip_ranges ON ip_num BETWEEN ip_start AND ip_end
        GROUP BY ip_num
    ) owners USING (ip_num)
),
group_offsets AS (
    SELECT * FROM saved_offsets
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_id ORDER BY saved_at DESC, until_offset DESC
    ) = 1
),
words AS (
    SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS value
    FROM text_lines
    WHERE NOT regexp_full_match(line, ' +')
)
