-- Typed dial attempts; rows whose request_data is not a JSON object are left out.
WITH parsed_attempts AS (
    SELECT campaign_id, created_at, CAST(created_at AS DATE) AS attempt_date,
           coalesce(nullif(json_extract_string(request_data, '$.loan_id'), ''), nullif(json_extract_string(request_data, '$.loan_Id'), '')) AS loan_id,
           json_extract_string(request_data, '$.contact_string') AS phone,
           CAST(CASE WHEN json_valid(meta_data) AND json_type(meta_data, '$.callRecordLogList') = 'ARRAY'
                     THEN json_array_length(meta_data, '$.callRecordLogList') END AS INTEGER) AS attempts
    FROM (SELECT DISTINCT * FROM call_attempts)
    WHERE (json_valid(request_data) AND ltrim(request_data) LIKE '{%')
)
SELECT * FROM parsed_attempts
