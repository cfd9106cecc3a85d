-- Dial attempts per phone, loan, UTC day and segment; every matching segment row counts.
WITH parsed_attempts AS (
    SELECT campaign_id, created_at, CAST(created_at AS DATE) AS attempt_date,
           coalesce(nullif(json_extract_string(request_data, '$.loan_id'), ''), nullif(json_extract_string(request_data, '$.loan_Id'), '')) AS loan_id,
           json_extract_string(request_data, '$.contact_string') AS phone,
           CAST(CASE WHEN json_valid(meta_data) AND json_type(meta_data, '$.callRecordLogList') = 'ARRAY'
                     THEN json_array_length(meta_data, '$.callRecordLogList') END AS INTEGER) AS attempts
    FROM (SELECT DISTINCT * FROM call_attempts)
    WHERE (json_valid(request_data) AND ltrim(request_data) LIKE '{%')
),
picked AS (
    SELECT DISTINCT * FROM parsed_attempts
    WHERE lower(campaign_id) IN ('chg_bot_c1', 'chg_bot_c2') AND phone IS NOT NULL
)
SELECT a.phone, a.loan_id, a.attempt_date, s.new_segments, CAST(sum(coalesce(a.attempts, 0)) AS BIGINT) AS attempts
FROM picked a
LEFT JOIN segments s
  ON s.loan_id = a.loan_id AND date_trunc('month', s.etl_date) = date_trunc('month', a.attempt_date)
GROUP BY 1, 2, 3, 4
