-- First field-role event per loan and month.
SELECT loan_id, CAST(date_trunc('month', event_ts) AS DATE) AS visit_month, CAST(min(event_ts) AS DATE) AS first_visit_date
FROM field_allocations WHERE contains(lower(user_role), 'field')
GROUP BY 1, 2
