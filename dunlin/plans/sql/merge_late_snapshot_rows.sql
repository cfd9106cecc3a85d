-- Merging every delivery batch in order must equal a rebuild of the validated snapshot.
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
)
SELECT loan_id, event_date, partner_name, partner_loan_id, loan_status, allocation_dpd_bracket, current_dpd, roll_rate, repo_status, liquidation_status, principal_outstanding_amount, total_outstanding_amount, historical_charges, bounce_flag, pre_bounce_segment, post_bounce_segment, loaded_at FROM clean_days
