-- Bot call outcomes per loan and local day.
WITH voice_raw AS (
    SELECT created_at + INTERVAL 330 MINUTE AS call_time,
           coalesce(nullif(json_extract_string(json_extract(metadata, '$.dynamicVariables'), '$.loan_id'), ''), nullif(json_extract_string(json_extract(metadata, '$.dynamicVariables'), '$.loan_Id'), '')) AS loan_id,
           lower(json_extract_string(metadata, '$.campaignId')) AS campaign_id,
           CAST(round(TRY_CAST(json_extract_string(metadata, '$.callDuration') AS DECIMAL(38,9))) AS BIGINT) AS call_duration,
           right(json_extract_string(metadata, '$.dynamicVariables.phone'), 10) AS phone,
           json_extract_string(metadata, '$.phone') AS phone_hash,
           CASE WHEN json_valid(result_insights) THEN result_insights END AS ri,
           result_insights AS raw_insights
    FROM voice_calls
    WHERE (json_valid(metadata) AND ltrim(metadata) LIKE '{%')
),
voice_typed AS (
    SELECT call_time, CAST(call_time AS DATE) AS call_date, loan_id, campaign_id, call_duration,
           CAST(CASE WHEN call_duration >= 10 THEN 1 ELSE 0 END AS INTEGER) AS answered, phone,
           coalesce(json_extract_string(ri, '$.data."Payment Intent Classification".value'), 'NA') AS ptp_value,
           TRY_CAST(json_extract_string(ri, '$.data."Right Party Contact".value') AS BOOLEAN) AS rpc,
           json_extract_string(ri, '$.data."Refusal to Pay Classification".value') AS refusal_reason,
           json_extract_string(ri, '$.data.Open.value.callStatus') AS call_status,
           raw_insights, phone_hash
    FROM voice_raw
),
voice_calls_parsed AS (
    SELECT call_time, call_date, loan_id, campaign_id, call_duration, answered, phone, ptp_value, rpc,
           refusal_reason, call_status
    FROM (SELECT DISTINCT * EXCLUDE (phone_hash) FROM voice_typed)
),
ai_days AS (
    SELECT loan_id, call_date, CAST(date_trunc('month', call_date) AS DATE) AS call_month,
           CAST(sum(call_duration) AS BIGINT) AS total_duration,
           CAST(1 AS INTEGER) AS connected_flag,
           CAST(max(CASE WHEN lower(ptp_value) = 'yes' THEN 1 ELSE 0 END) AS INTEGER) AS ptp_flag,
           CAST(max(CASE WHEN rpc THEN 1 ELSE 0 END) AS INTEGER) AS rpc_flag,
           CAST(max(CASE WHEN answered = 1 THEN 1 ELSE 0 END) AS INTEGER) AS answered_flag,
           CAST(max(CASE WHEN lower(refusal_reason) = 'grievance or dispute' THEN 1 ELSE 0 END) AS INTEGER) AS grievance_flag,
           CAST(max(CASE WHEN lower(refusal_reason) = 'salary issue' THEN 1 ELSE 0 END) AS INTEGER) AS salary_issue_flag,
           CAST(max(CASE WHEN lower(refusal_reason) = 'business loss' THEN 1 ELSE 0 END) AS INTEGER) AS business_loss_flag,
           CAST(max(CASE WHEN lower(refusal_reason) = 'job loss' THEN 1 ELSE 0 END) AS INTEGER) AS job_loss_flag,
           CAST(max(CASE WHEN lower(refusal_reason) = 'medical issue' THEN 1 ELSE 0 END) AS INTEGER) AS medical_issue_flag,
           CAST(max(CASE WHEN lower(refusal_reason) = 'financial problem' THEN 1 ELSE 0 END) AS INTEGER) AS financial_problem_flag
    FROM voice_calls_parsed
    WHERE campaign_id = 'chg_bot_c1' AND loan_id IS NOT NULL
    GROUP BY loan_id, call_date
)
SELECT * FROM ai_days
