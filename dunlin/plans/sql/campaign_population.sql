-- Loans on the agency list of the campaign month.
SELECT DISTINCT loan_id, DATE '2026-03-01' AS campaign_month
FROM agent_calls WHERE allocation_month = DATE '2026-03-01' AND loan_id IS NOT NULL
