-- Per loan-day charge totals and line items, zero-filled, split_a preferred on a shared day.
WITH day_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY loan_id, event_date
            ORDER BY CASE WHEN source_feed = 'split_a' THEN 0 ELSE 1 END, source_feed ASC NULLS LAST, bounce_till_date ASC NULLS LAST, bounce_received_till_date ASC NULLS LAST, bounce_waiver_till_date ASC NULLS LAST, bounce_received_monthly ASC NULLS LAST, penal_interest_till_date ASC NULLS LAST, penal_interest_received_till_date ASC NULLS LAST, penal_interest_waiver_till_date ASC NULLS LAST, penal_interest_received_monthly ASC NULLS LAST, late_payment_till_date ASC NULLS LAST, late_payment_received_till_date ASC NULLS LAST, late_payment_waiver_till_date ASC NULLS LAST, late_payment_received_monthly ASC NULLS LAST, legal_notice_till_date ASC NULLS LAST, legal_notice_received_till_date ASC NULLS LAST, legal_notice_waiver_till_date ASC NULLS LAST, legal_notice_received_monthly ASC NULLS LAST, visit_till_date ASC NULLS LAST, visit_received_till_date ASC NULLS LAST, visit_waiver_till_date ASC NULLS LAST, visit_received_monthly ASC NULLS LAST, fuel_till_date ASC NULLS LAST, fuel_received_till_date ASC NULLS LAST, fuel_waiver_till_date ASC NULLS LAST, fuel_received_monthly ASC NULLS LAST, total_charges_till_date ASC NULLS LAST, total_charges_received_till_date ASC NULLS LAST
        ) AS rn
        FROM charge_ledger
    ) WHERE rn = 1
)
SELECT loan_id, event_date, source_feed,
       CAST(coalesce(total_charges_till_date, 0) AS DECIMAL(18,2)) AS total_charges_till_date,
       CAST(coalesce(total_charges_received_till_date, 0) AS DECIMAL(18,2)) AS total_charges_received_till_date,
       CAST(coalesce(bounce_waiver_till_date, 0) + coalesce(penal_interest_waiver_till_date, 0) + coalesce(late_payment_waiver_till_date, 0) + coalesce(legal_notice_waiver_till_date, 0) + coalesce(visit_waiver_till_date, 0) + coalesce(fuel_waiver_till_date, 0) AS DECIMAL(18,2)) AS total_charges_waiver_till_date,
       CAST((coalesce(bounce_till_date, 0) - coalesce(bounce_received_till_date, 0) - coalesce(bounce_waiver_till_date, 0)) + (coalesce(penal_interest_till_date, 0) - coalesce(penal_interest_received_till_date, 0) - coalesce(penal_interest_waiver_till_date, 0)) + (coalesce(late_payment_till_date, 0) - coalesce(late_payment_received_till_date, 0) - coalesce(late_payment_waiver_till_date, 0)) + (coalesce(legal_notice_till_date, 0) - coalesce(legal_notice_received_till_date, 0) - coalesce(legal_notice_waiver_till_date, 0)) + (coalesce(visit_till_date, 0) - coalesce(visit_received_till_date, 0) - coalesce(visit_waiver_till_date, 0)) + (coalesce(fuel_till_date, 0) - coalesce(fuel_received_till_date, 0) - coalesce(fuel_waiver_till_date, 0)) AS DECIMAL(18,2)) AS total_charges_due_till_date,
       CAST(coalesce(bounce_received_monthly, 0) + coalesce(penal_interest_received_monthly, 0) + coalesce(late_payment_received_monthly, 0) + coalesce(legal_notice_received_monthly, 0) + coalesce(visit_received_monthly, 0) + coalesce(fuel_received_monthly, 0) AS DECIMAL(18,2)) AS total_charges_received_monthly,
       CAST(coalesce(bounce_received_monthly, 0) AS DECIMAL(18,2)) AS bounce_received_monthly, CAST(coalesce(penal_interest_received_monthly, 0) AS DECIMAL(18,2)) AS penal_interest_received_monthly, CAST(coalesce(late_payment_received_monthly, 0) AS DECIMAL(18,2)) AS late_payment_received_monthly, CAST(coalesce(legal_notice_received_monthly, 0) AS DECIMAL(18,2)) AS legal_notice_received_monthly, CAST(coalesce(visit_received_monthly, 0) AS DECIMAL(18,2)) AS visit_received_monthly,
       CAST(coalesce(fuel_received_monthly, 0) AS DECIMAL(18,2)) AS misc_received_monthly
FROM day_rows
