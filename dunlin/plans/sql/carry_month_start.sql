-- Bucket per loan-day with the previous row's bucket on the 1st of a month.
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
windowed AS (SELECT * FROM clean_days WHERE event_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31')
SELECT loan_id, event_date,
       CASE WHEN day(event_date) = 1 THEN lag(current_dpd) OVER (PARTITION BY loan_id ORDER BY event_date)
            ELSE current_dpd END AS bucket
FROM windowed
