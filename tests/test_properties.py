"""Properties of the pipelines whose output is not fixed row by row."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dunlin.plans import jobs

D = dt.date


def _unique(df, keys):
    return df.count() == df.select(*keys).distinct().count()


def test_master_table_is_one_row_per_loan_day(spark, sf001):
    df = jobs.master_daily(spark, sf001)
    assert df.count() > 0 and _unique(df, ["loan_id", "day"])
    assert df.filter(F.col("roll_rate").isin("Normal", "Roll-back", "Roll-forward", "Stable")).count() > 0
    assert df.filter(F.upper("loan_id").startswith("TES") | F.upper("loan_id").startswith("DUMMY")).count() == 0


def test_attribution_rows_are_one_per_loan_month(spark, sf001):
    for name, month in (("ai_attribution", "call_month"), ("combined_attribution", "call_month"), ("manual_attribution", "campaign_month")):
        df = getattr(jobs, name)(spark, sf001)
        assert df.count() > 0 and _unique(df, ["loan_id", month]), name


def test_credited_call_never_follows_its_payment(spark, sf001):
    df = jobs.arbitrate_channels(spark, sf001)
    assert df.filter(F.col("ai_call_date") > F.col("payment_date")).count() == 0
    assert df.filter(F.col("manual_call_date") > F.col("payment_date")).count() == 0
    labels = {r[0] for r in df.select("payment_attribution").distinct().collect()}
    assert labels <= {"ai", "manual", "No one"} and {"ai", "No one"} <= labels


def test_monthly_totals_add_up(spark, sf001):
    df = jobs.attribution_summary(spark, sf001)
    per_month = df.select("call_month", "ai_charges_paid", "no_one_charges_paid", "total_charges_paid").distinct().collect()
    assert per_month
    for r in per_month:
        assert r.ai_charges_paid + r.no_one_charges_paid == r.total_charges_paid


def test_unpaid_or_foreclosed_is_never_credited(spark, sf001):
    df = jobs.combined_attribution(spark, sf001)
    bad = df.filter(((F.col("paid_flag") == "Not paid") | (F.lower("prior_status") == "foreclosed"))
                    & (F.col("payment_attribution") != "No one"))
    assert bad.count() == 0
    assert {r[0] for r in df.select("loan_bucket").distinct().collect()} <= {"Tenure Closed", "Current", "other"}


def test_target_curves_start_at_zero_and_end_on_month_end(spark, sf0001):
    curve = jobs.daily_targets(spark, sf0001)
    wide = jobs.pivot_checkpoints(spark, sf0001)
    first = curve.filter(F.dayofmonth("target_date") == 1)
    assert first.filter((F.col("res_pct") != 0) | (F.col("rb_pct") != 0)).count() == 0
    ends = curve.filter(F.col("target_date") == F.last_day("target_date")).select(
        "region", "bucket", (F.months_between(F.trunc("target_date", "month"), F.lit("2026-04-01")) + 1).cast("int").alias("ms"),
        F.round("res_pct", 9).alias("v"))
    expected = wide.select("region", "bucket", F.col("month_sort").alias("ms"), F.round("rme", 9).alias("v"))
    assert {tuple(r) for r in ends.collect()} == {tuple(r) for r in expected.collect()}
    assert spark.table("daily_targets").count() == curve.count()


def test_charges_snapshot_labels(spark, sf001):
    df = jobs.charges_snapshot(spark, sf001)
    statuses = {r[0] for r in df.select("derived_status").distinct().collect()}
    assert statuses <= {"Active", "Write-off 365+", "Repossessed", "Liquidated", "Tenure Closed - Charges Pending", "Not Eligible", None}
    assert "Active" in statuses
    assert _unique(df, ["loan_id", "event_date"])


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    from tests.helpers import rows
    before = rows(jobs.combined_attribution(spark, sf0001))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows(jobs.combined_attribution(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


@pytest.mark.parametrize("job", ["combined_attribution", "ai_attribution"])
@pytest.mark.parametrize("months", [(D(2026, 2, 1), D(2026, 2, 1)), (D(2026, 1, 15), D(2026, 3, 31)), (D(2026, 3, 1), D(2026, 3, 1))])
def test_month_bounded_attribution_equals_unbounded_rows(spark, sf001, months, job):
    from dunlin.config import RunConfig
    full = getattr(jobs, job)(spark, sf001).filter(
        F.col("call_month").between(months[0].replace(day=1), months[1].replace(day=1))
    )
    bounded = getattr(jobs, job)(spark, sf001, RunConfig(attribution_months=months))
    assert full.count() > 0
    assert full.exceptAll(bounded).count() == 0 and bounded.exceptAll(full).count() == 0


def test_month_bounded_attribution_prunes_dated_scans(spark, sf0001):
    from dunlin.config import RunConfig
    df = jobs.combined_attribution(spark, sf0001, RunConfig(attribution_months=(D(2026, 2, 1), D(2026, 2, 1))))
    pushed = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "PushedFilters" in line]
    assert any("transaction_date" in line for line in pushed)
    assert any("created_at" in line for line in pushed)
