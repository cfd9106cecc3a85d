-- Exact distinct loans per campaign and local day (the estimate must come within the allowed error).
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
)
SELECT campaign_id, call_date, count(DISTINCT loan_id) AS loans_called
FROM voice_calls_parsed WHERE loan_id IS NOT NULL AND campaign_id IS NOT NULL
GROUP BY campaign_id, call_date
