"""As-of joins and top-1 per key against brute-force answers on small built rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunlin.operators.pool import loan_terms
from dunlin.operators.relational import asof_backward, asof_forward, latest_per_key

D0 = dt.date(2024, 1, 1)

EVENTS = T.StructType([
    T.StructField("k", T.StringType()), T.StructField("ev_day", T.DateType()), T.StructField("ev_id", T.IntegerType()),
])
FACTS = T.StructType([
    T.StructField("k", T.StringType()), T.StructField("f_day", T.DateType()), T.StructField("v", T.IntegerType()),
])


def _day(rng, null_share=0.08):
    return None if rng.random() < null_share else D0 + dt.timedelta(days=rng.randrange(0, 60))


def _rows(seed):
    """Random events and facts, with NULL keys, NULL days, same-day facts and keys without facts.
    Fact days are unique per key, as call days are."""
    rng = random.Random(seed)
    keys = ["a", "b", "c", "d", None]
    events = [(rng.choice(keys), _day(rng), i) for i in range(120)]
    facts, seen = [], set()
    for i in range(150):
        k, d = rng.choice(keys[:3] + [None]), _day(rng)
        if (k, d) in seen:
            continue
        seen.add((k, d))
        facts.append((k, d, i))
    # An event and a fact on the same day.
    events.append(("a", D0 + dt.timedelta(days=10), 999))
    if ("a", D0 + dt.timedelta(days=10)) not in seen:
        facts.append(("a", D0 + dt.timedelta(days=10), 1000))
    return events, facts


def _brute_backward(events, facts, back):
    out = {}
    for k, d, i in events:
        best = None
        if k is not None and d is not None:
            for fk, fd, v in facts:
                if fk == k and fd is not None and d - dt.timedelta(days=back) <= fd <= d:
                    if best is None or fd > best[0]:
                        best = (fd, v)
        out[i] = best or (None, None)
    return out


def _brute_forward(events, facts, ahead):
    out = {}
    for k, d, i in events:
        best = None
        if k is not None and d is not None:
            for fk, fd, _ in facts:
                if fk == k and fd is not None and d <= fd <= d + dt.timedelta(days=ahead):
                    if best is None or fd < best:
                        best = fd
        out[i] = best
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_asof_backward_equals_brute_force(spark, seed):
    events, facts = _rows(seed)
    ev, fa = spark.createDataFrame(events, EVENTS), spark.createDataFrame(facts, FACTS)
    got = asof_backward(ev, fa, "k", "ev_day", "f_day", ["v"], F.date_sub("ev_day", 7)).collect()
    assert len(got) == len(events)
    assert {r.ev_id: (r.f_day, r.v) for r in got} == _brute_backward(events, facts, 7)


@pytest.mark.parametrize("seed", [4, 5])
def test_asof_forward_equals_brute_force(spark, seed):
    events, facts = _rows(seed)
    ev, fa = spark.createDataFrame(events, EVENTS), spark.createDataFrame(facts, FACTS)
    got = asof_forward(ev, fa, "k", "ev_day", "f_day", F.date_add("ev_day", 5)).collect()
    assert len(got) == len(events)
    assert {r.ev_id: r.f_day for r in got} == _brute_forward(events, facts, 5)


def test_latest_per_key_equals_brute_force_and_ignores_order(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["a", "b", "c", None]), _day(rng, 0.2), rng.choice([1, 2, None])) for _ in range(200)]
    rows += rows[:20]  # exact repeated rows
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("d", T.DateType()), T.StructField("x", T.IntegerType())])
    df = spark.createDataFrame(rows, schema)

    def nulls_last(v):
        return (v is None, v)

    want = {}
    for k, d, x in rows:
        # Latest day first (NULL day last, as Spark's descending order puts it), then smallest x, NULLs last.
        cand = ((d is None, -(d.toordinal()) if d else 0), nulls_last(x))
        if k not in want or cand < want[k][0]:
            want[k] = (cand, (d, x))
    for shuffled in (df, df.orderBy(F.rand(3)).repartition(7)):
        got = {r.k: (r.d, r.x) for r in latest_per_key(shuffled, ["k"], [F.col("d").desc()]).collect()}
        assert got == {k: v[1] for k, v in want.items()}


def test_tables_with_a_row_per_loan_are_not_gathered_in_the_driver(spark):
    loans = spark.createDataFrame([("L1", None, None)], "loan_id string, first_emi_due_date date, emi_amount decimal(18,2)")
    terms = loan_terms(loans.withColumn("updated_at", F.lit("2024-01-01").cast("timestamp_ntz")))
    assert [tuple(r) for r in terms.collect()] == [("L1", None, None, None)]
    assert "Broadcast" not in terms._jdf.queryExecution().executedPlan().toString()
