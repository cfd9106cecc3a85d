-- Six checkpoint targets per region, bucket and month as fractions.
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
)
SELECT * FROM pivoted
