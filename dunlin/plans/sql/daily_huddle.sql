-- Sums per partner and day; month to date by range, the month before up to the same day number.
WITH master AS MATERIALIZED (SELECT loan_id, partner_name FROM {current_loan_master}),
paid AS MATERIALIZED (
    SELECT partner_name, transaction_date AS day, sum(amount) AS amount,
           sum(coalesce(fee_charges_portion_derived, 0) + coalesce(penalty_charges_portion_derived, 0)) AS charges
    FROM {ingest_payments} JOIN master USING (loan_id) GROUP BY ALL
),
called AS (
    SELECT partner_name, day, count(DISTINCT loan_id) FILTER (WHERE reached) AS reached, count(DISTINCT loan_id) FILTER (WHERE promised) AS promised
    FROM (
        SELECT loan_id, call_date AS day, answered = 1 AS reached, lower(ptp_value) = 'yes' AS promised FROM {parse_voice_calls}
        UNION ALL
        SELECT loan_id, call_date, talk_seconds >= 10, ptp = 1 FROM {parse_agent_calls}
    ) JOIN master USING (loan_id) GROUP BY ALL
),
calendar AS (
    SELECT partner_name, CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT DISTINCT partner_name FROM master)
)
SELECT c.partner_name, c.day, CAST(coalesce(p.amount, 0) AS DECIMAL(28,2)) AS collected, CAST(coalesce(p.charges, 0) AS DECIMAL(28,2)) AS charges_collected,
       CAST(coalesce((SELECT sum(amount) FROM paid x WHERE x.partner_name = c.partner_name
                      AND x.day BETWEEN date_trunc('month', c.day) AND c.day), 0) AS DECIMAL(28,2)) AS collected_mtd,
       CAST(coalesce((SELECT sum(amount) FROM paid x WHERE x.partner_name = c.partner_name
                      AND date_trunc('month', x.day) = date_trunc('month', c.day) - INTERVAL 1 MONTH
                      AND day(x.day) <= day(c.day)), 0) AS DECIMAL(28,2)) AS collected_prev_mtd,
       coalesce(k.reached, 0) AS loans_reached, coalesce(k.promised, 0) AS loans_promised
FROM calendar c LEFT JOIN paid p ON p.partner_name = c.partner_name AND p.day = c.day
LEFT JOIN called k ON k.partner_name = c.partner_name AND k.day = c.day
