-- Instalment amount and due cycle per loan.
WITH chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY loan_id ORDER BY first_emi_due_date DESC NULLS LAST, updated_at DESC, updated_at ASC NULLS LAST, partner_name ASC NULLS LAST, product_type ASC NULLS LAST, applicant_name ASC NULLS LAST, applicant_contact_number ASC NULLS LAST, applicant_city ASC NULLS LAST, applicant_state ASC NULLS LAST, emi_amount ASC NULLS LAST, emi_date ASC NULLS LAST, first_emi_due_date ASC NULLS LAST, loan_sanction_date ASC NULLS LAST, maturity_date ASC NULLS LAST, loan_tenure ASC NULLS LAST, loan_status ASC NULLS LAST, vehicle_make_model ASC NULLS LAST
        ) AS rn
        FROM loans
    ) WHERE rn = 1
),
known AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC, updated_at ASC NULLS LAST, partner_name ASC NULLS LAST, product_type ASC NULLS LAST, applicant_name ASC NULLS LAST, applicant_contact_number ASC NULLS LAST, applicant_city ASC NULLS LAST, applicant_state ASC NULLS LAST, emi_amount ASC NULLS LAST, emi_date ASC NULLS LAST, first_emi_due_date ASC NULLS LAST, loan_sanction_date ASC NULLS LAST, maturity_date ASC NULLS LAST, loan_tenure ASC NULLS LAST, loan_status ASC NULLS LAST, vehicle_make_model ASC NULLS LAST) AS rn
        FROM loans WHERE emi_amount IS NOT NULL
    ) WHERE rn = 1
)
SELECT c.loan_id, c.first_emi_due_date, coalesce(c.emi_amount, k.emi_amount) AS emi_amount,
       CAST(day(c.first_emi_due_date) AS INTEGER) AS cycle_day
FROM chosen c LEFT JOIN known k ON k.loan_id = c.loan_id
