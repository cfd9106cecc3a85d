-- Recovery type per reconciled loan-month.
WITH month_end AS (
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
first_payments AS (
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
),
inst AS (
    SELECT loan_id, CAST(date_trunc('month', due_date) AS DATE) AS m, sum(installment_amount) AS instalment_due
    FROM schedule GROUP BY 1, 2
),
j AS (
    SELECT r.loan_id, r.ledger_month, coalesce(i.instalment_due, 0) AS inst_due, coalesce(r.charges_due, 0) AS due,
           coalesce(p.emi_paid, 0) AS emi, coalesce(p.charges_paid, 0) AS chg
    FROM reconciled r
    LEFT JOIN inst i ON i.loan_id = r.loan_id AND i.m = r.ledger_month
    LEFT JOIN first_payments p ON p.loan_id = r.loan_id AND p.payment_month = r.ledger_month
)
SELECT loan_id, ledger_month, CAST(inst_due + due AS DECIMAL(18,2)) AS total_due, CAST(emi + chg AS DECIMAL(18,2)) AS total_received,
       CASE WHEN emi + chg = 0 THEN 'NOT_RECOVERED'
            WHEN emi >= inst_due AND chg >= due THEN 'FULL_RECOVERY'
            WHEN emi >= inst_due OR chg = 0 THEN 'PARTIAL_RECOVERY'
            ELSE 'NOT_RECOVERED' END AS recovery_type
FROM j
