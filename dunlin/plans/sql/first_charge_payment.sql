-- Earliest charge-paying payment per loan and month.
WITH first_payments AS (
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
)
SELECT * FROM first_payments
