"""Management reports: laws that hold on whole tables, and small cases worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dunlin.operators import reports as R
from dunlin.operators.snapshot import current_loans
from dunlin.plans import jobs
from dunlin.sources.schemas import SCHEMAS
from dunlin.sources.tables import Tables

D = dt.date


def feed(spark, name, rows):
    """Rows of a feed with only some columns given."""
    return spark.createDataFrame([{**dict.fromkeys(SCHEMAS[name].names), **r} for r in rows], SCHEMAS[name])


def payment(loan, day, amount, fee=None, **more):
    money = {"amount": Decimal(amount), "fee_charges_portion_derived": fee and Decimal(fee)}
    return {"loan_id": loan, "transaction_date": day, "transaction_id": f"{loan}{day}", "source_feed": "payment_data", **money, **more}


@pytest.fixture(scope="module")
def loans(spark):
    return feed(spark, "loans", [{"loan_id": "A", "partner_name": "P", "loan_sanction_date": D(2026, 1, 31)}, {"loan_id": "B", "partner_name": "Q", "loan_sanction_date": D(2026, 1, 2)}])


def test_huddle_compares_a_long_month_with_all_of_a_short_one(spark, loans):
    paid = feed(spark, "payments", [payment("A", D(2026, 2, 1), 10), payment("A", D(2026, 2, 28), 5, 2), payment("A", D(2026, 3, 31), 7), payment("A", D(2025, 12, 31), 3), payment("none", D(2026, 3, 1), 99)])
    bot = spark.createDataFrame([("A", D(2026, 3, 31), 1, "No"), ("A", D(2026, 3, 31), 0, "YES"), ("B", D(2026, 3, 30), 0, None)], "loan_id string, call_date date, answered int, ptp_value string")
    agency = spark.createDataFrame([("A", D(2026, 3, 31), 60, 0), ("B", D(2026, 3, 31), None, 1), (None, D(2026, 3, 31), 60, 1)], "loan_id string, call_date date, talk_seconds int, ptp int")
    found = {(r.partner_name, r.day): tuple(r)[2:] for r in R.daily_huddle(loans, paid, bot, agency, D(2026, 1, 15), D(2026, 3, 31)).collect()}
    assert len(found) == 2 * 76
    assert found["P", D(2026, 3, 31)] == (7, 0, 7, 15, 1, 1)
    assert found["P", D(2026, 3, 27)] == (0, 0, 0, 10, 0, 0)
    assert found["P", D(2026, 1, 31)] == (0, 0, 0, 3, 0, 0)
    assert found["P", D(2026, 2, 28)] == (5, 2, 15, 0, 0, 0)
    assert found["Q", D(2026, 3, 31)] == (0, 0, 0, 0, 0, 1)


def test_dues_by_type_add_up_to_the_reconciled_ledger(spark, sf001):
    by_type = jobs.charge_recovery_by_type(spark, sf001).groupBy("ledger_month").agg(F.sum("due").alias("due"), F.sum("received_in_month").alias("got"))
    ledger = jobs.reconcile_ledger(spark, sf001).groupBy("ledger_month").agg(F.sum("charges_due").alias("due"), F.sum("charges_collected").alias("got"))
    assert sorted(map(tuple, by_type.collect())) == sorted(map(tuple, ledger.collect()))


def test_charges_paid_add_up_to_all_merged_payments(spark, sf001):
    merged = jobs.PM.merge_payments(Tables(spark, sf001).payments)
    assert jobs.reconcile_charge_receipts(spark, sf001).agg(F.sum("paid")).first()[0] == merged.agg(F.sum(R._charges())).first()[0]


def test_a_side_without_rows_counts_as_nothing(spark):
    paid = feed(spark, "payments", [payment("A", D(2026, 1, 3), 9, 4), payment("B", D(2026, 1, 3), 9, 4), payment("C", D(2026, 1, 3), 9), payment("E", D(2026, 1, 3), 9, 4)])
    booked = [{"loan_id": i, "event_date": D(2026, 1, 9), "source_feed": "split_a", "visit_received_monthly": Decimal(n)} for i, n in (("B", 4), ("D", 1), ("E", 1))]
    found = R.reconcile_charge_receipts(paid, feed(spark, "charge_ledger", booked)).collect()
    assert {r.loan_id: (r.status, r.difference) for r in found} == {"A": ("not booked", 4), "B": ("matched", 0), "D": ("not paid", -1), "E": ("different", 3)}


def test_agencies_share_out_all_credited_charges(spark, sf001):
    given = jobs.collector_productivity(spark, sf001)
    touched = R.attribute_channel(jobs.last_touch_manual(spark, sf001), jobs.payment_modes(spark, sf001), "manual_call_date", "manual")
    prior = jobs.prior_month_status(spark, sf001).withColumnRenamed("status_month", "payment_month")
    credited = touched.where("payment_attribution = 'manual'").join(prior, ["loan_id", "payment_month"], "left").where("coalesce(lower(prior_status), '') != 'foreclosed'")
    assert given.agg(F.sum("charges_collected")).first()[0] == credited.agg(F.sum("charges_paid")).first()[0] > 0
    assert given.select("agency", "month").distinct().count() == given.count()


def test_refusals_before_and_after_a_payment(spark):
    days = [("A", 5, 1, 1), ("A", 9, 1, 0), ("B", 20, 1, 0), ("C", 4, 0, 0)]
    flags = list(R.REFUSAL_REASONS.values())
    calls = spark.createDataFrame([(i, D(2026, 1, d), D(2026, 1, 1), a, b) for i, d, a, b in days], f"loan_id string, call_date date, call_month date, {flags[0]} int, {flags[1]} int")
    for flag in flags[2:]:
        calls = calls.withColumn(flag, F.lit(0))
    paid = feed(spark, "payments", [payment("A", D(2026, 1, 9), 9, 1), payment("B", D(2026, 1, 19), 9, 1), payment("B", D(2026, 1, 21), 9)])
    found = {r.refusal_reason: tuple(r)[2:] for r in R.refusal_reason_outcomes(calls, paid).collect()}
    assert found == {"grievance or dispute": (3, 2, 1), "salary issue": (1, 1, 1)}


def test_every_target_has_a_row_and_lookups_ignore_case(spark, loans):
    targets = spark.createDataFrame([("South", "X", D(2026, 1, 5), 0.5, 0.0), ("South", "Y", D(2026, 1, 5), 0.5, 0.1)], "region string, bucket string, target_date date, res_pct double, rb_pct double")
    days = feed(spark, "loan_days", [{"loan_id": i, "event_date": D(2026, 1, 5), "allocation_dpd_bracket": " 1 TO 29", "current_dpd": c} for i, c in (("A", "Current"), ("B", None))])
    where = loans.withColumn("applicant_state", F.when(F.col("loan_id") == "A", " KERALA ").otherwise("kerala"))
    resolution = spark.createDataFrame([("A", D(2026, 1, 1), D(2026, 1, 5)), ("B", D(2026, 1, 1), D(2026, 1, 6))], "loan_id string, due_month date, first_payment_date date")
    buckets = feed(spark, "plan_buckets", [{"snapshot_bucket": "1 to 29", "plan_bucket": "X", "bucket_rank": 2}, {"snapshot_bucket": "1 to 29 ", "plan_bucket": "Y", "bucket_rank": 2}, {"snapshot_bucket": "Current", "plan_bucket": "X", "bucket_rank": 0}])
    found = R.target_attainment(targets, days, where, resolution, buckets, feed(spark, "plan_regions", [{"state": "Kerala", "region": "South"}])).orderBy("bucket").collect()
    assert [tuple(r)[3:] for r in found] == [(2, 0.5, 0.5, 1.0, 0.0, 0.5, None), (0, 0.5, None, None, 0.1, None, None)]


def test_every_loan_counts_once_a_month_in_its_vintage(spark, sf001):
    found = jobs.vintage_delinquency(spark, sf001)
    days = jobs._days(spark, sf001).join(current_loans(Tables(spark, sf001).loans).select("loan_id"), "loan_id")
    assert found.agg(F.sum("loans")).first()[0] == days.select("loan_id", F.trunc("event_date", "month")).distinct().count()
    assert found.where("loans_30plus > loans OR pos_30plus > pos OR loans_30plus > 0 AND share_30plus = 0").count() == 0


def test_months_on_book_count_month_boundaries(spark, loans):
    days = feed(spark, "loan_days", [{"loan_id": i, "event_date": D(2026, 2, 1), "current_dpd": c} for i, c in (("A", "30-59 dpd "), ("B", "x"))])
    buckets = feed(spark, "plan_buckets", [{"snapshot_bucket": "30-59 DPD", "plan_bucket": "X", "bucket_rank": 3}])
    assert [tuple(r) for r in R.vintage_delinquency(days, loans, buckets).collect()] == [(D(2026, 1, 1), 1, 2, 1, 0, 0, 0.5)]
