-- Loans and balances per day, partner and bucket group.
WITH clean_days AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY loan_id, event_date
            ORDER BY loaded_at DESC, partner_name ASC NULLS LAST, partner_loan_id ASC NULLS LAST, loan_status ASC NULLS LAST, allocation_dpd_bracket ASC NULLS LAST, current_dpd ASC NULLS LAST, roll_rate ASC NULLS LAST, repo_status ASC NULLS LAST, liquidation_status ASC NULLS LAST, principal_outstanding_amount ASC NULLS LAST, total_outstanding_amount ASC NULLS LAST, historical_charges ASC NULLS LAST, bounce_flag ASC NULLS LAST, pre_bounce_segment ASC NULLS LAST, post_bounce_segment ASC NULLS LAST
        ) AS rn
        FROM loan_days
        WHERE loan_id IS NOT NULL AND trim(loan_id) <> ''
          AND loaded_at >= CAST(event_date AS TIMESTAMP)
    ) WHERE rn = 1
),
bucket_values AS (SELECT DISTINCT current_dpd AS raw_bucket FROM clean_days WHERE current_dpd IS NOT NULL),
band_raw AS (
    SELECT raw_bucket,
           TRY_CAST(regexp_extract(raw_bucket, '^(\d+) to (\d+)$', 1) AS INTEGER) AS lo,
           TRY_CAST(regexp_extract(raw_bucket, '^(\d+) to (\d+)$', 2) AS INTEGER) AS hi,
           TRY_CAST(regexp_extract(raw_bucket, '^(\d+)-(\d+) DPD$', 1) AS INTEGER) AS dlo,
           TRY_CAST(regexp_extract(raw_bucket, '^(\d+)-(\d+) DPD$', 2) AS INTEGER) AS dhi
    FROM bucket_values
),
bands AS (
    SELECT raw_bucket, lo, hi,
           coalesce((lo = 1 AND hi = 29) OR (lo % 30 = 0 AND lo BETWEEN 30 AND 330 AND hi = lo + 29), false) AS is_band,
           CASE WHEN (dlo = 1 AND dhi = 29) OR (dlo % 30 = 0 AND dlo BETWEEN 30 AND 330 AND dhi = dlo + 29)
                THEN CASE WHEN dlo = 1 THEN 2 ELSE dlo // 30 + 2 END END AS dash_rank
    FROM band_raw
),
schemes AS (
    SELECT raw_bucket,
           CASE WHEN raw_bucket IN ('Current', 'Current to X') THEN raw_bucket
                WHEN is_band AND hi < 90 THEN raw_bucket || ' DPD'
                WHEN is_band AND hi < 180 THEN '90 to 179 DPD'
                WHEN is_band THEN '180 to 365 DPD'
                WHEN raw_bucket = '360+' THEN 'Write-off 365+'
                ELSE 'Others' END AS scenario,
           CASE WHEN raw_bucket IN ('Current', 'current') THEN 'Current'
                WHEN raw_bucket IN ('Current To X', 'current to x') THEN 'Current To X'
                WHEN is_band THEN lo || '-' || hi || ' DPD'
                WHEN raw_bucket = '360+' THEN 'Writeoff-365'
                ELSE raw_bucket END AS label,
           CASE WHEN raw_bucket IN ('Current', 'current') THEN 'Current'
                WHEN raw_bucket IN ('Current To X', 'current to x') THEN 'Current To X'
                WHEN is_band AND lo >= 180 THEN '180-365 DPD'
                WHEN is_band AND lo >= 90 THEN '90-179 DPD'
                WHEN is_band THEN lo || '-' || hi || ' DPD'
                WHEN raw_bucket = '360+' THEN 'Writeoff-365'
                ELSE raw_bucket END AS bucket_group,
           CAST(CASE WHEN raw_bucket IN ('Current', 'current') THEN 0
                     WHEN raw_bucket IN ('Current To X', 'current to x') THEN 1
                     WHEN raw_bucket = '360+' THEN 14
                     ELSE dash_rank END AS INTEGER) AS bucket_rank
    FROM bands
)
SELECT d.event_date, d.partner_name, s.bucket_group, count(*) AS loans,
       CAST(sum(d.principal_outstanding_amount) AS DECIMAL(28,2)) AS pos,
       CAST(sum(d.total_outstanding_amount) AS DECIMAL(28,2)) AS tos
FROM clean_days d LEFT JOIN schemes s ON s.raw_bucket = d.current_dpd
GROUP BY 1, 2, 3
