-- Range join of payments to answered agency days: greatest(p - 7, month start) <= c <= p.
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
first_payments AS (
    SELECT loan_id, payment_month, transaction_date AS payment_date, charges_paid, emi_paid FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, payment_month
                                     ORDER BY transaction_date, charges_paid, emi_paid) AS rn
        FROM (
            SELECT loan_id, transaction_date, CAST(date_trunc('month', transaction_date) AS DATE) AS payment_month,
                   CAST(coalesce(fee_charges_portion_derived, 0) + coalesce(penalty_charges_portion_derived, 0) AS DECIMAL(18,2)) AS charges_paid,
                   CAST(coalesce(principal_portion_derived, 0) + coalesce(interest_portion_derived, 0) AS DECIMAL(18,2)) AS emi_paid
            FROM payments
        ) WHERE charges_paid > 0
    ) WHERE rn = 1
),
matched AS (
    SELECT f.*, d.call_date, d.ptp_flag, d.rpc_flag, d.total_talk_seconds,
           row_number() OVER (PARTITION BY f.loan_id, f.payment_month ORDER BY d.call_date DESC NULLS LAST) AS rn
    FROM first_payments f
    LEFT JOIN manual_days d
      ON d.loan_id = f.loan_id AND d.answered_flag = 1 AND d.call_date <= f.payment_date
     AND d.call_date >= greatest(f.payment_date - INTERVAL 7 DAY, date_trunc('month', f.payment_date))
)
SELECT loan_id, payment_month, payment_date, charges_paid, emi_paid, call_date AS manual_call_date,
       ptp_flag AS manual_ptp_flag, rpc_flag AS manual_rpc_flag, total_talk_seconds AS manual_talk_seconds,
       CAST(payment_date - call_date AS INTEGER) AS days_to_manual_call
FROM matched WHERE rn = 1
