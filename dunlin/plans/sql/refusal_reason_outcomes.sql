-- A loan has paid when some charge payment of the month is on or after its first day with the reason.
WITH days AS MATERIALIZED (SELECT * FROM {ai_call_days}),
given AS (
    SELECT loan_id, call_month, call_date, 'grievance or dispute' AS refusal_reason FROM days WHERE grievance_flag = 1
    UNION ALL
    SELECT loan_id, call_month, call_date, 'salary issue' AS refusal_reason FROM days WHERE salary_issue_flag = 1
    UNION ALL
    SELECT loan_id, call_month, call_date, 'business loss' AS refusal_reason FROM days WHERE business_loss_flag = 1
    UNION ALL
    SELECT loan_id, call_month, call_date, 'job loss' AS refusal_reason FROM days WHERE job_loss_flag = 1
    UNION ALL
    SELECT loan_id, call_month, call_date, 'medical issue' AS refusal_reason FROM days WHERE medical_issue_flag = 1
    UNION ALL
    SELECT loan_id, call_month, call_date, 'financial problem' AS refusal_reason FROM days WHERE financial_problem_flag = 1
),
per_loan AS (
    SELECT loan_id, call_month, refusal_reason, count(*) AS days, min(call_date) AS first_day FROM given GROUP BY ALL
)
SELECT call_month, refusal_reason, CAST(sum(days) AS BIGINT) AS refusal_days, count(*) AS loans,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM {ingest_payments} p
           WHERE p.loan_id = g.loan_id AND p.transaction_date >= first_day AND date_trunc('month', p.transaction_date) = call_month
             AND coalesce(fee_charges_portion_derived, 0) + coalesce(penalty_charges_portion_derived, 0) > 0
       )) AS loans_paid
FROM per_loan g GROUP BY call_month, refusal_reason
