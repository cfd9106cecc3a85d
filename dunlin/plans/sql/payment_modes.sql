-- Smallest stored mode per loan and day.
WITH modes AS (
    SELECT loan_id, transaction_date, min(mode_of_payment) AS mode_of_payment FROM payments GROUP BY loan_id, transaction_date
)
SELECT * FROM modes
