-- Paid or unpaid per loan and due month.
SELECT loan_id, CAST(date_trunc('month', due_date) AS DATE) AS due_month, min(due_date) AS first_due_date,
       min(payment_date) AS first_payment_date,
       CASE WHEN min(payment_date) IS NOT NULL THEN 'paid' ELSE 'unpaid' END AS resolution
FROM schedule GROUP BY 1, 2
