-- Piecewise-linear daily targets from the month's three checkpoints.
WITH pivoted AS (
    SELECT region, region_sort, bucket, bucket_sort, month, month_sort,
           coalesce(max(v) FILTER (WHERE checkpoint = '10th' AND metric = 'Res%'), 0) AS r10,
           coalesce(max(v) FILTER (WHERE checkpoint = '10th' AND metric = 'RB%'), 0) AS rb10,
           coalesce(max(v) FILTER (WHERE checkpoint = '20th' AND metric = 'Res%'), 0) AS r20,
           coalesce(max(v) FILTER (WHERE checkpoint = '20th' AND metric = 'RB%'), 0) AS rb20,
           coalesce(max(v) FILTER (WHERE checkpoint = 'Month End' AND metric = 'Res%'), 0) AS rme,
           coalesce(max(v) FILTER (WHERE checkpoint = 'Month End' AND metric = 'RB%'), 0) AS rbme
    FROM (SELECT *, TRY_CAST(trim(replace(value, '%', '')) AS DOUBLE) / 100.0 AS v FROM aop_targets)
    GROUP BY 1, 2, 3, 4, 5, 6
),
days AS (
    SELECT p.*, CAST(d AS DATE) AS target_date,
           day(CAST(d AS DATE)) AS dd, day(last_day(CAST(d AS DATE))) AS len
    FROM pivoted p,
         generate_series(CAST(DATE '2026-04-01' + to_months(p.month_sort - 1) AS TIMESTAMP),
                         CAST(last_day(DATE '2026-04-01' + to_months(p.month_sort - 1)) AS TIMESTAMP),
                         INTERVAL 1 DAY) AS g(d)
)
SELECT region, bucket, target_date,
       CASE WHEN dd <= 10 THEN r10 / 10 * (dd - 1)
            WHEN dd <= 20 THEN (r20 - r10) / 10 * (dd - 11) + r10
            WHEN dd = len THEN rme
            ELSE (rme - r20) / (len - 20) * (dd - 21) + r20 END AS res_pct,
       CASE WHEN dd <= 10 THEN rb10 / 10 * (dd - 1)
            WHEN dd <= 20 THEN (rb20 - rb10) / 10 * (dd - 11) + rb10
            WHEN dd = len THEN rbme
            ELSE (rbme - rb20) / (len - 20) * (dd - 21) + rb20 END AS rb_pct
FROM days
