-- Both sides per loan and month, joined from either.
WITH paid AS (
    SELECT loan_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
           sum(coalesce(fee_charges_portion_derived, 0) + coalesce(penalty_charges_portion_derived, 0)) AS paid
    FROM {ingest_payments} GROUP BY ALL
),
both_sides AS (
    SELECT coalesce(p.loan_id, b.loan_id) AS loan_id, coalesce(p.month, b.ledger_month) AS month,
           CAST(coalesce(paid, 0) AS DECIMAL(28,2)) AS paid, CAST(coalesce(charges_collected, 0) AS DECIMAL(28,2)) AS booked
    FROM paid p FULL JOIN {reconcile_ledger} b ON p.loan_id = b.loan_id AND p.month = b.ledger_month
)
SELECT *, CAST(paid - booked AS DECIMAL(28,2)) AS difference,
       CASE WHEN paid = booked THEN 'matched' WHEN booked = 0 THEN 'not booked' WHEN paid = 0 THEN 'not paid' ELSE 'different' END AS status
FROM both_sides WHERE paid <> 0 OR booked <> 0
