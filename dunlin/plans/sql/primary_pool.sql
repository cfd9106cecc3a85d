-- Own-book loans on the pool day by class.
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
classed AS (
    SELECT loan_id, loan_status, principal_outstanding_amount AS pos, total_outstanding_amount AS tos,
           coalesce(repo_status, 'N') AS repo, coalesce(liquidation_status, 'N') AS liq
    FROM clean_days WHERE event_date = DATE '2026-03-02' AND partner_name = 'PartnerX'
)
SELECT loan_id,
       CASE WHEN pos > 100 AND tos > 100 AND repo = 'N' AND liq = 'N' AND loan_status IN ('Active', 'Write off 365', 'Subrogated') THEN '1.Eligible_Pool'
            WHEN pos > 100 AND tos > 100 AND repo = 'Y' AND liq = 'N' AND loan_status IN ('Active', 'Active Repossession') THEN '2.Repossessed'
            WHEN pos > 100 AND tos > 100 AND repo = 'Y' AND liq = 'Y' THEN '3.Liquidated' END AS pool_class,
       loan_status, pos, tos
FROM classed
WHERE pool_class IS NOT NULL
