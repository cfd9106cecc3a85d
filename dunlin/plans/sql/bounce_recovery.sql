-- The month's presentation of each loan, with the first instalment payment from its due date on.
WITH kept AS (SELECT DISTINCT loan_id, emi_due_date, debit_status FROM {debit_status}),
paid AS MATERIALIZED (
    SELECT loan_id, transaction_date FROM {ingest_payments}
    WHERE coalesce(principal_portion_derived, 0) + coalesce(interest_portion_derived, 0) > 0
),
found AS (
    SELECT k.*, (SELECT min(transaction_date) FROM paid p WHERE p.loan_id = k.loan_id AND transaction_date >= emi_due_date) - emi_due_date AS after
    FROM kept k
)
SELECT partner_name, CAST(date_trunc('month', emi_due_date) AS DATE) AS due_month, count(*) AS presented,
       count(*) FILTER (WHERE debit_status = 'REJECTED') AS bounced, bounced / presented AS bounce_rate,
       count(*) FILTER (WHERE debit_status = 'REJECTED' AND after <= 7) AS recovered_7d,
       count(*) FILTER (WHERE debit_status = 'REJECTED' AND after <= 15) AS recovered_15d,
       count(*) FILTER (WHERE debit_status = 'REJECTED' AND after <= 30) AS recovered_30d
FROM found LEFT JOIN {current_loan_master} USING (loan_id) GROUP BY ALL
