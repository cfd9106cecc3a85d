-- Month's auto-debit outcome on each day of its one-month validity.
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY loan_id, date_trunc('month', emi_due_date)
            ORDER BY CASE bounce_flag WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END, month ASC NULLS LAST, emi_due_date ASC NULLS LAST, bounce_flag ASC NULLS LAST, nach_type_flag ASC NULLS LAST
        ) AS rn
        FROM debit_presentations
    ) WHERE rn = 1
)
SELECT loan_id, CAST(g.d AS DATE) AS day, emi_due_date,
       CASE bounce_flag WHEN 0 THEN 'ACCEPTED' WHEN 1 THEN 'REJECTED' END AS debit_status
FROM kept, generate_series(CAST(emi_due_date AS TIMESTAMP), CAST(emi_due_date + INTERVAL 1 MONTH AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY) AS g(d)
