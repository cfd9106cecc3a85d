-- Final delivery per agency call id with typed talk time and disposition flags.
WITH agent_parsed AS (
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
)
SELECT * FROM agent_parsed
