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
),
agent_parsed AS (
    SELECT shoot_id, loan_id, right(customer_contact_number, 10) AS phone, allocation_month, call_start_time,
           CAST(call_start_time AS DATE) AS call_date, disposition,
           CAST(CASE WHEN regexp_full_match(total_talk_time_duration, '\d{1,2}:\d{1,2}:\d{1,2}')
                      AND TRY_CAST(regexp_extract(total_talk_time_duration, '^(\d{1,2}):(\d{1,2}):(\d{1,2})$', 1) AS INTEGER) <= 23
                      AND TRY_CAST(regexp_extract(total_talk_time_duration, '^(\d{1,2}):(\d{1,2}):(\d{1,2})$', 2) AS INTEGER) <= 59
                      AND TRY_CAST(regexp_extract(total_talk_time_duration, '^(\d{1,2}):(\d{1,2}):(\d{1,2})$', 3) AS INTEGER) <= 59
                 THEN TRY_CAST(regexp_extract(total_talk_time_duration, '^(\d{1,2}):(\d{1,2}):(\d{1,2})$', 1) AS INTEGER) * 3600 + TRY_CAST(regexp_extract(total_talk_time_duration, '^(\d{1,2}):(\d{1,2}):(\d{1,2})$', 2) AS INTEGER) * 60
                      + TRY_CAST(regexp_extract(total_talk_time_duration, '^(\d{1,2}):(\d{1,2}):(\d{1,2})$', 3) AS INTEGER) END AS INTEGER) AS talk_seconds,
           CAST(CASE WHEN disposition = 'rpc' THEN 1 ELSE 0 END AS INTEGER) AS rpc,
           CAST(CASE WHEN lower(disposition) IN ('promise to pay', 'future ptp') THEN 1 ELSE 0 END AS INTEGER) AS ptp
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY shoot_id
            ORDER BY call_start_time DESC NULLS FIRST, loan_id ASC NULLS LAST, customer_contact_number ASC NULLS LAST, allocation_month ASC NULLS LAST, call_status ASC NULLS LAST, total_talk_time_duration ASC NULLS LAST, disposition ASC NULLS LAST
        ) AS rn
        FROM agent_calls
    ) WHERE rn = 1
),
manual_days AS (
    SELECT loan_id, call_date, CAST(date_trunc('month', call_date) AS DATE) AS call_month,
           CAST(1 AS INTEGER) AS allocated_flag,
           CAST(max(CASE WHEN talk_seconds > 0 THEN 1 ELSE 0 END) AS INTEGER) AS connected_flag,
           CAST(max(CASE WHEN talk_seconds >= 10 THEN 1 ELSE 0 END) AS INTEGER) AS answered_flag,
           CAST(max(rpc) AS INTEGER) AS rpc_flag,
           CAST(max(ptp) AS INTEGER) AS ptp_flag,
           CAST(sum(talk_seconds) AS BIGINT) AS total_talk_seconds
    FROM agent_parsed
    WHERE loan_id IS NOT NULL AND call_start_time IS NOT NULL
    GROUP BY loan_id, call_date
),
promises AS (
    SELECT 'ai' AS channel, loan_id, call_date AS promise_date FROM ai_days WHERE ptp_flag = 1
    UNION ALL
    SELECT 'manual', loan_id, call_date FROM manual_days WHERE ptp_flag = 1
),
paid AS (SELECT DISTINCT loan_id, transaction_date FROM payments WHERE amount > 0),
kept AS (
    SELECT p.channel, p.loan_id, p.promise_date, CAST(date_trunc('month', p.promise_date) AS DATE) AS promise_month,
           min(y.transaction_date) AS payment_date
    FROM promises p
    LEFT JOIN paid y
      ON y.loan_id = p.loan_id AND y.transaction_date >= p.promise_date AND y.transaction_date <= p.promise_date + INTERVAL 7 DAY
    GROUP BY ALL
)
SELECT channel, loan_id, promise_date, promise_month, payment_date,
       CAST(payment_date - promise_date AS INTEGER) AS days_to_payment,
       CAST(CASE WHEN payment_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS kept
FROM kept
