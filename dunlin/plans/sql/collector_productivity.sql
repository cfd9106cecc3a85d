-- Counts per agency and month next to the charges of payments credited to agency calls.
WITH calls AS MATERIALIZED (
    SELECT c.*, CASE WHEN trim(t.agency) <> '' THEN lower(trim(t.agency)) END AS agency
    FROM {parse_agent_calls} c LEFT JOIN agent_call_teams t USING (shoot_id) WHERE loan_id IS NOT NULL
),
credited AS (
    SELECT l.payment_month, l.charges_paid,
           (SELECT c.shoot_id FROM calls c
            WHERE c.loan_id = l.loan_id AND c.call_date = l.manual_call_date AND c.talk_seconds >= 10
            ORDER BY c.call_start_time DESC, c.shoot_id LIMIT 1) AS shoot_id
    FROM {last_touch_manual} l
    LEFT JOIN {payment_modes} m ON m.loan_id = l.loan_id AND m.transaction_date = l.payment_date
    LEFT JOIN {prior_month_status} s ON s.loan_id = l.loan_id AND s.status_month = l.payment_month
    WHERE manual_call_date IS NOT NULL AND coalesce(lower(mode_of_payment), '') NOT IN ('nach', 'online-nach')
      AND coalesce(lower(prior_status), '') <> 'foreclosed'
),
measures AS (
    SELECT agency, date_trunc('month', allocation_month) AS month, count(DISTINCT loan_id) AS loans, 0 AS answered, 0 AS promised, 0 AS charges
    FROM calls GROUP BY ALL
    UNION ALL
    SELECT agency, date_trunc('month', call_date), 0, count(DISTINCT (loan_id, call_date)) FILTER (WHERE talk_seconds >= 10),
           count(DISTINCT (loan_id, call_date)) FILTER (WHERE ptp = 1), 0
    FROM calls WHERE call_date IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT agency, payment_month, 0, 0, 0, charges_paid FROM credited JOIN calls USING (shoot_id)
)
SELECT agency, CAST(month AS DATE) AS month, CAST(sum(loans) AS BIGINT) AS loans_allocated, CAST(sum(answered) AS BIGINT) AS answered_days,
       CAST(sum(promised) AS BIGINT) AS promise_days, CAST(sum(charges) AS DECIMAL(28,2)) AS charges_collected
FROM measures GROUP BY ALL
HAVING loans_allocated <> 0 OR answered_days <> 0 OR promise_days <> 0 OR charges_collected <> 0
