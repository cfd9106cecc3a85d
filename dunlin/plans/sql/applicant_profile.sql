-- Current loan version with normalised applicant city, state and region.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC, partner_name ASC NULLS LAST, product_type ASC NULLS LAST, applicant_name ASC NULLS LAST, applicant_contact_number ASC NULLS LAST, applicant_city ASC NULLS LAST, applicant_state ASC NULLS LAST, emi_amount ASC NULLS LAST, emi_date ASC NULLS LAST, first_emi_due_date ASC NULLS LAST, loan_sanction_date ASC NULLS LAST, maturity_date ASC NULLS LAST, loan_tenure ASC NULLS LAST, loan_status ASC NULLS LAST, vehicle_make_model ASC NULLS LAST) AS rn
        FROM loans
    ) WHERE rn = 1
)
SELECT loan_id, partner_name, product_type, trim(applicant_name) AS applicant_name,
       right(regexp_replace(applicant_contact_number, '[^0-9]', '', 'g'), 10) AS applicant_contact_number,
       CASE WHEN applicant_city IN ('New Delhi South', 'New Delhi Central', 'New Delhi South West', 'New Delhi West',
                                    'Delhi East', 'Delhi North', 'Delhi South', 'Delhi West') THEN 'Delhi'
            WHEN applicant_city = 'Greater Noida West' THEN 'Noida'
            ELSE applicant_city END AS applicant_city,
       CASE WHEN applicant_city IN ('Delhi East', 'Ghaziabad', 'Greater Noida West', 'New Delhi West', 'Delhi North',
                                    'Faridabad', 'New Delhi South', 'New Delhi Central', 'New Delhi South West', 'Noida',
                                    'Gautam Buddha Nagar') THEN 'NCR'
            WHEN applicant_city = 'Gurgaon' THEN 'Haryana'
            ELSE applicant_state END AS applicant_state,
       CASE WHEN applicant_state IN ('Karnataka', 'Tamil Nadu', 'Telangana', 'Kerala', 'Andhra Pradesh', 'Hyderabad', 'Pondicherry') THEN 'South'
            WHEN applicant_state IN ('Maharashtra', 'Madhya Pradesh', 'Gujarat', 'Goa', 'Dadra & Nagar Haveli', 'Daman & Diu') THEN 'West'
            WHEN applicant_state IN ('NCR', 'West Bengal', 'Uttar Pradesh', 'Punjab', 'Rajasthan', 'Haryana', 'Uttarakhand', 'Bihar',
                                     'Himachal Pradesh', 'Jharkhand', 'Assam', 'Chandigarh', 'Odisha') THEN 'North & East'
       END AS applicant_region,
       vehicle_make_model, loan_sanction_date, maturity_date, loan_tenure, loan_status
FROM cur
