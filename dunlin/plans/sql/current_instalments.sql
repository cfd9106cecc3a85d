-- This month's instalments with the loan's last payment over its whole schedule.
WITH inst AS (
    SELECT s.loan_id, s.installment_no, s.due_date, s.installment_amount, s.payment_date,
           (SELECT max(x.payment_date) FROM schedule x WHERE x.loan_id = s.loan_id) AS last_payment_date,
           CAST(CASE WHEN s.payment_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS payment_flag
    FROM schedule s
    WHERE date_trunc('month', s.due_date) = DATE '2026-03-01'
)
SELECT * FROM inst
