-- Last ledger row per loan-month, preferring split_a on a shared day.
WITH month_end AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, CAST(date_trunc('month', event_date) AS DATE) AS ledger_month,
               row_number() OVER (
                   PARTITION BY loan_id, date_trunc('month', event_date)
                   ORDER BY event_date DESC, CASE WHEN source_feed = 'split_a' THEN 0 ELSE 1 END, event_date ASC NULLS LAST, source_feed ASC NULLS LAST, bounce_till_date ASC NULLS LAST, bounce_received_till_date ASC NULLS LAST, bounce_waiver_till_date ASC NULLS LAST, bounce_received_monthly ASC NULLS LAST, penal_interest_till_date ASC NULLS LAST, penal_interest_received_till_date ASC NULLS LAST, penal_interest_waiver_till_date ASC NULLS LAST, penal_interest_received_monthly ASC NULLS LAST, late_payment_till_date ASC NULLS LAST, late_payment_received_till_date ASC NULLS LAST, late_payment_waiver_till_date ASC NULLS LAST, late_payment_received_monthly ASC NULLS LAST, legal_notice_till_date ASC NULLS LAST, legal_notice_received_till_date ASC NULLS LAST, legal_notice_waiver_till_date ASC NULLS LAST, legal_notice_received_monthly ASC NULLS LAST, visit_till_date ASC NULLS LAST, visit_received_till_date ASC NULLS LAST, visit_waiver_till_date ASC NULLS LAST, visit_received_monthly ASC NULLS LAST, fuel_till_date ASC NULLS LAST, fuel_received_till_date ASC NULLS LAST, fuel_waiver_till_date ASC NULLS LAST, fuel_received_monthly ASC NULLS LAST, total_charges_till_date ASC NULLS LAST, total_charges_received_till_date ASC NULLS LAST
               ) AS rn
        FROM charge_ledger
    ) WHERE rn = 1
)
SELECT loan_id, ledger_month, event_date, source_feed, total_charges_till_date, total_charges_received_till_date FROM month_end
