-- Loan-months of each channel with the month's latest segment and paid status.
WITH bot AS (SELECT * FROM {ai_monthly_call_metrics}),
tried AS (
    SELECT loan_id, call_month AS month, 'ai' AS channel, answered_days, rpc_days, ptp_days
    FROM (SELECT DISTINCT loan_id, call_month FROM {ai_attempt_days} UNION SELECT loan_id, call_month FROM bot) LEFT JOIN bot USING (loan_id, call_month)
    UNION ALL
    SELECT loan_id, call_month, 'manual', answered_days, rpc_days, ptp_days FROM {manual_monthly_call_metrics}
    UNION ALL
    SELECT loan_id, visit_month, 'field', NULL, NULL, NULL FROM {first_field_visit}
),
named AS (
    SELECT loan_id, date_trunc('month', etl_date) AS month, lower(trim(new_segments)) AS segment FROM segments
    QUALIFY row_number() OVER (PARTITION BY loan_id, date_trunc('month', etl_date) ORDER BY etl_date DESC, new_segments NULLS LAST) = 1
)
SELECT t.month, segment, channel, count(*) AS loans_tried,
       CASE WHEN channel <> 'field' THEN count(*) FILTER (WHERE answered_days > 0) END AS loans_answered,
       CASE WHEN channel <> 'field' THEN count(*) FILTER (WHERE rpc_days > 0) END AS loans_rpc,
       CASE WHEN channel <> 'field' THEN count(*) FILTER (WHERE ptp_days > 0) END AS loans_promised,
       count(*) FILTER (WHERE resolution = 'paid') AS loans_paid
FROM tried t LEFT JOIN named n ON n.loan_id = t.loan_id AND n.month = t.month
LEFT JOIN {monthly_resolution} r ON r.loan_id = t.loan_id AND r.due_month = t.month
GROUP BY t.month, segment, channel
