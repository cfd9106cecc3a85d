-- Own-book loans at 1-59 DPD with an unpaid, already due instalment and charges due above 100.
WITH clean_days AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY loan_id, event_date
            ORDER BY loaded_at DESC, partner_name ASC NULLS LAST, partner_loan_id ASC NULLS LAST, loan_status ASC NULLS LAST, allocation_dpd_bracket ASC NULLS LAST, current_dpd ASC NULLS LAST, roll_rate ASC NULLS LAST, repo_status ASC NULLS LAST, liquidation_status ASC NULLS LAST, principal_outstanding_amount ASC NULLS LAST, total_outstanding_amount ASC NULLS LAST, historical_charges ASC NULLS LAST, bounce_flag ASC NULLS LAST, pre_bounce_segment ASC NULLS LAST, post_bounce_segment ASC NULLS LAST
        ) AS rn
        FROM loan_days
        WHERE loan_id IS NOT NULL AND trim(loan_id) <> ''
          AND loaded_at >= CAST(event_date AS TIMESTAMP)
    ) WHERE rn = 1
),
inst AS (
    SELECT s.loan_id, s.installment_no, s.due_date, s.installment_amount, s.payment_date,
           (SELECT max(x.payment_date) FROM schedule x WHERE x.loan_id = s.loan_id) AS last_payment_date,
           CAST(CASE WHEN s.payment_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS payment_flag
    FROM schedule s
    WHERE date_trunc('month', s.due_date) = DATE '2026-03-01'
),
month_end AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, CAST(date_trunc('month', event_date) AS DATE) AS ledger_month,
               row_number() OVER (
                   PARTITION BY loan_id, date_trunc('month', event_date)
                   ORDER BY event_date DESC, CASE WHEN source_feed = 'split_a' THEN 0 ELSE 1 END, event_date ASC NULLS LAST, source_feed ASC NULLS LAST, bounce_till_date ASC NULLS LAST, bounce_received_till_date ASC NULLS LAST, bounce_waiver_till_date ASC NULLS LAST, bounce_received_monthly ASC NULLS LAST, penal_interest_till_date ASC NULLS LAST, penal_interest_received_till_date ASC NULLS LAST, penal_interest_waiver_till_date ASC NULLS LAST, penal_interest_received_monthly ASC NULLS LAST, late_payment_till_date ASC NULLS LAST, late_payment_received_till_date ASC NULLS LAST, late_payment_waiver_till_date ASC NULLS LAST, late_payment_received_monthly ASC NULLS LAST, legal_notice_till_date ASC NULLS LAST, legal_notice_received_till_date ASC NULLS LAST, legal_notice_waiver_till_date ASC NULLS LAST, legal_notice_received_monthly ASC NULLS LAST, visit_till_date ASC NULLS LAST, visit_received_till_date ASC NULLS LAST, visit_waiver_till_date ASC NULLS LAST, visit_received_monthly ASC NULLS LAST, fuel_till_date ASC NULLS LAST, fuel_received_till_date ASC NULLS LAST, fuel_waiver_till_date ASC NULLS LAST, fuel_received_monthly ASC NULLS LAST, total_charges_till_date ASC NULLS LAST, total_charges_received_till_date ASC NULLS LAST
               ) AS rn
        FROM charge_ledger
    ) WHERE rn = 1
),
reconciled AS (
    SELECT loan_id, ledger_month, event_date AS ledger_date, source_feed,
           CAST((coalesce(bounce_till_date, 0) - coalesce(bounce_received_till_date, 0) - coalesce(bounce_waiver_till_date, 0)) + (coalesce(penal_interest_till_date, 0) - coalesce(penal_interest_received_till_date, 0) - coalesce(penal_interest_waiver_till_date, 0)) + (coalesce(late_payment_till_date, 0) - coalesce(late_payment_received_till_date, 0) - coalesce(late_payment_waiver_till_date, 0)) + (coalesce(legal_notice_till_date, 0) - coalesce(legal_notice_received_till_date, 0) - coalesce(legal_notice_waiver_till_date, 0)) + (coalesce(visit_till_date, 0) - coalesce(visit_received_till_date, 0) - coalesce(visit_waiver_till_date, 0)) + (coalesce(fuel_till_date, 0) - coalesce(fuel_received_till_date, 0) - coalesce(fuel_waiver_till_date, 0)) AS DECIMAL(18,2)) AS charges_due,
           CAST(coalesce(bounce_received_monthly, 0) + coalesce(penal_interest_received_monthly, 0) + coalesce(late_payment_received_monthly, 0) + coalesce(legal_notice_received_monthly, 0) + coalesce(visit_received_monthly, 0) + coalesce(fuel_received_monthly, 0) AS DECIMAL(18,2)) AS charges_collected
    FROM month_end
),
last_day_row AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY event_date DESC) AS rn
        FROM clean_days WHERE event_date <= DATE '2026-03-20'
    ) WHERE rn = 1
),
loan AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC, partner_name ASC NULLS LAST, product_type ASC NULLS LAST, applicant_name ASC NULLS LAST, applicant_contact_number ASC NULLS LAST, applicant_city ASC NULLS LAST, applicant_state ASC NULLS LAST, emi_amount ASC NULLS LAST, emi_date ASC NULLS LAST, first_emi_due_date ASC NULLS LAST, loan_sanction_date ASC NULLS LAST, maturity_date ASC NULLS LAST, loan_tenure ASC NULLS LAST, loan_status ASC NULLS LAST, vehicle_make_model ASC NULLS LAST) AS rn
        FROM loans WHERE loan_status = 'Active' AND partner_name = 'PartnerX'
    ) WHERE rn = 1
)
SELECT i.loan_id, i.installment_no, i.due_date, i.installment_amount, l.applicant_name, l.applicant_contact_number,
       l.partner_name, d.current_dpd, r.charges_due, 'NOT_RECOVERED' AS recovery_type
FROM inst i
JOIN loan l ON l.loan_id = i.loan_id
JOIN last_day_row d ON d.loan_id = i.loan_id
LEFT JOIN reconciled r ON r.loan_id = i.loan_id AND r.ledger_month = DATE '2026-03-01'
WHERE i.payment_flag = 0 AND i.due_date <= DATE '2026-03-20'
  AND (i.last_payment_date IS NULL OR i.last_payment_date < DATE '2026-03-01')
  AND d.current_dpd IN ('1 to 29', '30 to 59')
  AND r.charges_due > 100
