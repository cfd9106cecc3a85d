-- Latest non-telecalling allocation per loan.
SELECT loan_id, employee_id, user_team,
       CASE WHEN starts_with(lower(user_team), 'inhouse') THEN 'Inhouse' ELSE user_team END AS agency,
       event_ts AS allocated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY loan_id
        ORDER BY event_ts DESC, doc_created_at DESC, employee_id ASC NULLS LAST, source ASC NULLS LAST, user_team ASC NULLS LAST, event ASC NULLS LAST, user_role ASC NULLS LAST, event_ts ASC NULLS LAST, doc_created_at ASC NULLS LAST
    ) AS rn
    FROM field_allocations
    WHERE event = 'ALLOCATED' AND NOT contains(lower(user_team), 'tele')
) WHERE rn = 1
