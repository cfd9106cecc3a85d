-- One row per transaction id; the payment_data feed wins, then the smallest remaining values.
SELECT transaction_id, loan_id, transaction_date, mode_of_payment, fee_charges_portion_derived,
       penalty_charges_portion_derived, principal_portion_derived, interest_portion_derived, amount
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY CASE source_feed WHEN 'payment_data' THEN 0 WHEN 'payment_data_v2' THEN 1 ELSE 2 END,
                 loan_id ASC NULLS LAST, transaction_date ASC NULLS LAST, source_feed ASC NULLS LAST, mode_of_payment ASC NULLS LAST, fee_charges_portion_derived ASC NULLS LAST, penalty_charges_portion_derived ASC NULLS LAST, principal_portion_derived ASC NULLS LAST, interest_portion_derived ASC NULLS LAST, amount ASC NULLS LAST
    ) AS rn
    FROM payments
) WHERE rn = 1
