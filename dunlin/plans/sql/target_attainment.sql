-- Daily plan of the quarter before against the loan-days of the same region and bucket.
WITH aop_targets AS (SELECT * FROM aop_targets_prior),
plan AS (
    SELECT *, CAST(DATE '2026-01-01' + to_months(month_sort - 1) AS DATE) AS first_day FROM {pivot_checkpoints}
),
plan_days AS (
    SELECT *, CAST(unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY)) AS DATE) AS target_date FROM plan
),
targets AS (
    SELECT *, day(target_date) AS d, day(last_day(target_date)) AS n FROM plan_days
),
buckets AS MATERIALIZED (
    SELECT lower(trim(snapshot_bucket)) AS raw, arg_min(plan_bucket, snapshot_bucket) AS bucket, arg_min(bucket_rank, snapshot_bucket) AS bucket_rank
    FROM plan_buckets GROUP BY ALL
),
regions AS (SELECT lower(trim(state)) AS state, arg_min(region, state) AS region FROM plan_regions GROUP BY ALL),
actual AS (
    SELECT r.region, b.bucket, d.event_date, count(*) AS loans,
           count(*) FILTER (WHERE s.first_payment_date <= d.event_date) AS resolved,
           count(*) FILTER (WHERE c.bucket_rank < b.bucket_rank) AS rolled_back
    FROM {ingest_loan_days} d
    JOIN {current_loan_master} m USING (loan_id)
    JOIN regions r ON r.state = lower(trim(m.applicant_state))
    JOIN buckets b ON b.raw = lower(trim(d.allocation_dpd_bracket))
    LEFT JOIN buckets c ON c.raw = lower(trim(d.current_dpd))
    LEFT JOIN {monthly_resolution} s ON s.loan_id = d.loan_id AND s.due_month = date_trunc('month', d.event_date)
    GROUP BY ALL
),
curves AS (
    SELECT region, bucket, target_date,
           CASE WHEN d <= 10 THEN r10 / 10 * (d - 1) WHEN d <= 20 THEN (r20 - r10) / 10 * (d - 11) + r10
                WHEN d = n THEN rme ELSE (rme - r20) / (n - 20) * (d - 21) + r20 END AS res_pct,
           CASE WHEN d <= 10 THEN rb10 / 10 * (d - 1) WHEN d <= 20 THEN (rb20 - rb10) / 10 * (d - 11) + rb10
                WHEN d = n THEN rbme ELSE (rbme - rb20) / (n - 20) * (d - 21) + rb20 END AS rb_pct
    FROM targets
)
SELECT t.region, t.bucket, t.target_date, coalesce(loans, 0) AS loans,
       res_pct, resolved / loans AS res_actual, resolved / loans / nullif(res_pct, 0) AS res_attainment,
       rb_pct, rolled_back / loans AS rb_actual, rolled_back / loans / nullif(rb_pct, 0) AS rb_attainment
FROM curves t LEFT JOIN actual a ON a.region = t.region AND a.bucket = t.bucket AND a.event_date = t.target_date
