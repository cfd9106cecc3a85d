-- Latest version per loan; ties go to the smallest remaining values.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC, partner_name ASC NULLS LAST, product_type ASC NULLS LAST, applicant_name ASC NULLS LAST, applicant_contact_number ASC NULLS LAST, applicant_city ASC NULLS LAST, applicant_state ASC NULLS LAST, emi_amount ASC NULLS LAST, emi_date ASC NULLS LAST, first_emi_due_date ASC NULLS LAST, loan_sanction_date ASC NULLS LAST, maturity_date ASC NULLS LAST, loan_tenure ASC NULLS LAST, loan_status ASC NULLS LAST, vehicle_make_model ASC NULLS LAST) AS rn
    FROM loans
) WHERE rn = 1
