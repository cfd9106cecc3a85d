-- Each loan's last snapshot row of a month, by months since its sanction.
WITH buckets AS (
    SELECT lower(trim(snapshot_bucket)) AS bucket, arg_min(bucket_rank, snapshot_bucket) AS bucket_rank FROM plan_buckets GROUP BY ALL
),
last_rows AS (
    SELECT * FROM {ingest_loan_days}
    QUALIFY event_date = max(event_date) OVER (PARTITION BY loan_id, date_trunc('month', event_date))
),
marked AS (
    SELECT loan_sanction_date AS sanctioned, event_date, coalesce(principal_outstanding_amount, 0) AS balance, coalesce(bucket_rank >= 3, false) AS overdue
    FROM last_rows JOIN {current_loan_master} USING (loan_id) LEFT JOIN buckets ON bucket = lower(trim(current_dpd))
)
SELECT CAST(date_trunc('month', sanctioned) AS DATE) AS vintage, CAST(date_diff('month', sanctioned, event_date) AS INTEGER) AS months_on_book,
       count(*) AS loans, count(*) FILTER (WHERE overdue) AS loans_30plus, CAST(sum(balance) AS DECIMAL(28,2)) AS pos,
       CAST(coalesce(sum(balance) FILTER (WHERE overdue), 0) AS DECIMAL(28,2)) AS pos_30plus, loans_30plus / loans AS share_30plus
FROM marked GROUP BY ALL
