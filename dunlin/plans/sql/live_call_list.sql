-- What each borrower on the hard call list still owes after the payments since 20 March.
WITH listed AS (
    SELECT loan_id, CAST(sum(installment_amount) + max(charges_due) AS DECIMAL(28,2)) AS list_due
    FROM {hard_call_list}
    GROUP BY loan_id
),
paid AS (
    SELECT loan_id, sum(amount) AS paid, max(transaction_date) AS last_paid
    FROM {ingest_payments}
    WHERE transaction_date >= DATE '2026-03-20'
    GROUP BY loan_id
)
SELECT loan_id, list_due, CAST(coalesce(paid, 0) AS DECIMAL(28,2)) AS paid_since, last_paid,
       CAST(greatest(list_due - coalesce(paid, 0), 0) AS DECIMAL(28,2)) AS still_due,
       list_due > coalesce(paid, 0) AS to_call
FROM listed
LEFT JOIN paid USING (loan_id)
