-- Every loan in every month, with its instalments due, those still open from before, and what it paid.
WITH months AS (SELECT CAST(m AS DATE) AS month FROM (VALUES ('2026-01-01'), ('2026-02-01'), ('2026-03-01')) v(m)),
merged AS MATERIALIZED (SELECT * FROM {ingest_payments}),
instalments AS (
    SELECT loan_id, month, sum(installment_amount) FILTER (WHERE due_date >= month) AS due,
           sum(installment_amount) FILTER (WHERE due_date < month AND (payment_date IS NULL OR payment_date >= month)) AS arrears
    FROM schedule JOIN months ON due_date <= last_day(month) GROUP BY ALL
),
received AS (
    SELECT loan_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
           sum(coalesce(principal_portion_derived, 0) + coalesce(interest_portion_derived, 0)) AS collected
    FROM merged WHERE transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' GROUP BY ALL
),
per_loan AS (
    SELECT loan_id, month, coalesce(due, 0) AS due, coalesce(arrears, 0) AS arrears, coalesce(collected, 0) AS collected
    FROM instalments FULL JOIN received USING (loan_id, month)
),
opening AS (
    SELECT loan_id, CAST(date_trunc('month', event_date) AS DATE) AS month, label AS opening_bucket
    FROM {ingest_loan_days} LEFT JOIN {bucket_labels} ON raw_bucket = allocation_dpd_bracket
    QUALIFY event_date = max(event_date) OVER (PARTITION BY loan_id, date_trunc('month', event_date))
)
SELECT partner_name, month, opening_bucket, count(*) AS loans, CAST(sum(due) AS DECIMAL(28,2)) AS instalment_due,
       CAST(sum(p.arrears) AS DECIMAL(28,2)) AS arrears, CAST(sum(p.collected) AS DECIMAL(28,2)) AS collected,
       CAST(sum(p.collected) AS DOUBLE) / nullif(CAST(sum(p.due) + sum(p.arrears) AS DOUBLE), 0) AS efficiency
FROM per_loan p LEFT JOIN opening USING (loan_id, month) LEFT JOIN {current_loan_master} USING (loan_id)
WHERE p.due <> 0 OR p.arrears <> 0 OR p.collected <> 0
GROUP BY ALL
