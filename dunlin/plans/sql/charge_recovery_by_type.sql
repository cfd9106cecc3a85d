-- Month-end ledger rows turned into one row per charge type, then summed per partner and month.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY loan_id, date_trunc('month', event_date)
        ORDER BY event_date DESC, source_feed <> 'split_a', source_feed,
            bounce_till_date NULLS LAST, bounce_received_till_date NULLS LAST, bounce_waiver_till_date NULLS LAST, bounce_received_monthly NULLS LAST,
            penal_interest_till_date NULLS LAST, penal_interest_received_till_date NULLS LAST, penal_interest_waiver_till_date NULLS LAST, penal_interest_received_monthly NULLS LAST,
            late_payment_till_date NULLS LAST, late_payment_received_till_date NULLS LAST, late_payment_waiver_till_date NULLS LAST, late_payment_received_monthly NULLS LAST,
            legal_notice_till_date NULLS LAST, legal_notice_received_till_date NULLS LAST, legal_notice_waiver_till_date NULLS LAST, legal_notice_received_monthly NULLS LAST,
            visit_till_date NULLS LAST, visit_received_till_date NULLS LAST, visit_waiver_till_date NULLS LAST, visit_received_monthly NULLS LAST,
            fuel_till_date NULLS LAST, fuel_received_till_date NULLS LAST, fuel_waiver_till_date NULLS LAST, fuel_received_monthly NULLS LAST,
            total_charges_till_date NULLS LAST, total_charges_received_till_date NULLS LAST
    ) AS rn
    FROM charge_ledger
),
lines AS (
    SELECT loan_id, event_date, 'bounce' AS charge_type, coalesce(bounce_till_date, 0) AS accrued, coalesce(bounce_received_till_date, 0) AS received, coalesce(bounce_waiver_till_date, 0) AS waived, coalesce(bounce_received_monthly, 0) AS in_month FROM numbered WHERE rn = 1
    UNION ALL
    SELECT loan_id, event_date, 'penal_interest' AS charge_type, coalesce(penal_interest_till_date, 0) AS accrued, coalesce(penal_interest_received_till_date, 0) AS received, coalesce(penal_interest_waiver_till_date, 0) AS waived, coalesce(penal_interest_received_monthly, 0) AS in_month FROM numbered WHERE rn = 1
    UNION ALL
    SELECT loan_id, event_date, 'late_payment' AS charge_type, coalesce(late_payment_till_date, 0) AS accrued, coalesce(late_payment_received_till_date, 0) AS received, coalesce(late_payment_waiver_till_date, 0) AS waived, coalesce(late_payment_received_monthly, 0) AS in_month FROM numbered WHERE rn = 1
    UNION ALL
    SELECT loan_id, event_date, 'legal_notice' AS charge_type, coalesce(legal_notice_till_date, 0) AS accrued, coalesce(legal_notice_received_till_date, 0) AS received, coalesce(legal_notice_waiver_till_date, 0) AS waived, coalesce(legal_notice_received_monthly, 0) AS in_month FROM numbered WHERE rn = 1
    UNION ALL
    SELECT loan_id, event_date, 'visit' AS charge_type, coalesce(visit_till_date, 0) AS accrued, coalesce(visit_received_till_date, 0) AS received, coalesce(visit_waiver_till_date, 0) AS waived, coalesce(visit_received_monthly, 0) AS in_month FROM numbered WHERE rn = 1
    UNION ALL
    SELECT loan_id, event_date, 'fuel' AS charge_type, coalesce(fuel_till_date, 0) AS accrued, coalesce(fuel_received_till_date, 0) AS received, coalesce(fuel_waiver_till_date, 0) AS waived, coalesce(fuel_received_monthly, 0) AS in_month FROM numbered WHERE rn = 1
)
SELECT m.partner_name, CAST(date_trunc('month', event_date) AS DATE) AS ledger_month, charge_type,
       CAST(sum(accrued) AS DECIMAL(28,2)) AS accrued, CAST(sum(received) AS DECIMAL(28,2)) AS received,
       CAST(sum(waived) AS DECIMAL(28,2)) AS waived, CAST(sum(accrued - received - waived) AS DECIMAL(28,2)) AS due,
       CAST(sum(in_month) AS DECIMAL(28,2)) AS received_in_month,
       count(*) FILTER (WHERE accrued - received - waived > 0) AS loans_due,
       CAST(sum(received) AS DOUBLE) / nullif(CAST(sum(accrued - waived) AS DOUBLE), 0) AS recovery_rate
FROM lines LEFT JOIN {current_loan_master} m USING (loan_id)
GROUP BY ALL
