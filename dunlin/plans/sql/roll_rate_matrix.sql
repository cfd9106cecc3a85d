-- Opening and closing bucket labels of each loan's last row of the month, counted per partner and month.
WITH last_rows AS (
    SELECT * FROM {ingest_loan_days}
    QUALIFY event_date = max(event_date) OVER (PARTITION BY loan_id, date_trunc('month', event_date))
),
labels AS MATERIALIZED (
    SELECT raw_bucket, label, TRY_CAST(regexp_extract(label, '^(\d+)-\d+ DPD$', 1) AS INTEGER) AS from_day
    FROM {bucket_labels}
),
ranked AS MATERIALIZED (
    SELECT raw_bucket, label,
           CASE WHEN label = 'Current' THEN 0 WHEN label = 'Current To X' THEN 1 WHEN label = '1-29 DPD' THEN 2 WHEN label = 'Writeoff-365' THEN 14
                WHEN from_day BETWEEN 30 AND 330 AND label = (from_day // 30 * 30) || '-' || (from_day + 29) || ' DPD' THEN from_day // 30 + 2 END AS place
    FROM labels
)
SELECT partner_name, CAST(date_trunc('month', event_date) AS DATE) AS month, o.label AS opening_bucket, c.label AS closing_bucket,
       CASE WHEN c.place < o.place THEN 'Roll-back' WHEN c.place > o.place OR c.place + o.place = 28 THEN 'Roll-forward'
            WHEN c.place = o.place THEN 'Stable' END AS movement,
       count(*) AS loans
FROM last_rows LEFT JOIN ranked o ON o.raw_bucket = allocation_dpd_bracket LEFT JOIN ranked c ON c.raw_bucket = current_dpd
GROUP BY ALL
