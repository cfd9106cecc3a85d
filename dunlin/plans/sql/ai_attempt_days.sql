-- Distinct local days with a bot attempt per loan and month.
WITH parsed_attempts AS (
    SELECT campaign_id, created_at, CAST(created_at AS DATE) AS attempt_date,
           coalesce(nullif(json_extract_string(request_data, '$.loan_id'), ''), nullif(json_extract_string(request_data, '$.loan_Id'), '')) AS loan_id,
           json_extract_string(request_data, '$.contact_string') AS phone,
           CAST(CASE WHEN json_valid(meta_data) AND json_type(meta_data, '$.callRecordLogList') = 'ARRAY'
                     THEN json_array_length(meta_data, '$.callRecordLogList') END AS INTEGER) AS attempts
    FROM (SELECT DISTINCT * FROM call_attempts)
    WHERE (json_valid(request_data) AND ltrim(request_data) LIKE '{%')
),
local_days AS (
    SELECT loan_id, CAST(created_at + INTERVAL 330 MINUTE AS DATE) AS day
    FROM parsed_attempts
    WHERE lower(campaign_id) = 'chg_bot_c1' AND loan_id IS NOT NULL
)
SELECT loan_id, CAST(date_trunc('month', day) AS DATE) AS call_month, count(DISTINCT day) AS attempt_days
FROM local_days GROUP BY 1, 2
