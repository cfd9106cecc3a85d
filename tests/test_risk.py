"""Instalment risk: no look into the future, a defined answer without history, and an order that beats chance."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dunlin.operators import risk as RK
from dunlin.operators.snapshot import clean_loan_days, prior_month_status
from dunlin.plans import jobs
from dunlin.sources.schemas import SCHEMAS
from dunlin.sources.tables import Tables
from tests.test_reports import feed

D = dt.date
MARCH = D(2026, 3, 1)


def instalment(loan, due, paid=None):
    return {"loan_id": loan, "due_date": due, "payment_date": paid}


def test_instalment_months_counts_missed_and_open_instalments(spark):
    schedule = feed(spark, "schedule", [
        instalment("A", D(2025, 6, 5)), instalment("A", D(2026, 1, 5), D(2026, 2, 1)), instalment("A", D(2026, 2, 5), D(2026, 2, 28)),
        instalment("A", D(2026, 3, 5), D(2026, 3, 5)), instalment("A", D(2026, 4, 5)), instalment("B", D(2026, 2, 5), D(2025, 12, 1)),
    ])
    found = {(r.loan_id, r.month): (r.missed, r.open) for r in RK.instalment_months(schedule, MARCH).collect()}
    assert found.pop(("A", MARCH))[1] == 1
    assert found == {("A", D(2026, 1, 1)): (True, 1), ("A", D(2026, 2, 1)): (False, 2), ("B", D(2026, 2, 1)): (False, 0)}


def test_without_history_risk_is_one_half(spark):
    schedule = feed(spark, "schedule", [instalment("A", D(2026, 3, 31)), instalment("B", D(2026, 4, 1)), instalment(None, MARCH)])
    days = spark.createDataFrame([], SCHEMAS["loan_days"])
    assert [tuple(r) for r in RK.instalment_risk(schedule, days, MARCH).collect()] == [("A", 0.5)]


def test_later_facts_change_no_risk(spark, sf001):
    t = Tables(spark, sf001)
    paid = F.when(F.col("payment_date") < F.lit(MARCH), F.col("payment_date"))
    known = RK.instalment_risk(t.schedule.withColumn("payment_date", paid), t.loan_days.filter(F.col("event_date") < F.lit(MARCH)), MARCH)
    assert {tuple(r) for r in jobs.instalment_risk(spark, sf001).collect()} == {tuple(r) for r in known.collect()}


def share_in_order(rows):
    """Share of pairs of a loan that missed and one that did not where the former ranks higher; ties count half."""
    missed, paid = [s for s, y in rows if y], [s for s, y in rows if not y]
    return sum((a > b) + (a == b) / 2 for a in missed for b in paid) / (len(missed) * len(paid))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_risk_orders_loans_as_well_as_their_bucket(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    t = Tables(spark, root)
    due = t.schedule.filter(F.trunc("due_date", "month") == F.lit(MARCH))
    late = F.col("payment_date").isNull() | (F.col("payment_date") > F.last_day("due_date"))
    outcome = due.groupBy("loan_id").agg(F.bool_or(late).alias("missed"))
    days, _ = clean_loan_days(t.loan_days)
    bucket = prior_month_status(days).filter(F.col("status_month") == F.lit(MARCH)).join(
        F.broadcast(t.plan_buckets), F.col("prior_bucket") == F.col("snapshot_bucket"), "left")
    risk = jobs.instalment_risk(spark, root)
    rows = outcome.join(risk, "loan_id", "left").join(bucket.select("loan_id", "bucket_rank"), "loan_id", "left").collect()
    assert len(rows) == risk.count() and all(0 <= r.risk <= 1 for r in rows)
    by_risk = share_in_order([(r.risk, r.missed) for r in rows])
    by_bucket = share_in_order([(-1 if r.bucket_rank is None else r.bucket_rank, r.missed) for r in rows])
    assert by_risk >= by_bucket - 0.02, (by_risk, by_bucket)
    assert abs(sum(r.risk for r in rows) - sum(r.missed for r in rows)) <= 0.15 * len(rows)
