"""Business rules on small hand-built rows, including NULLs and repeated keys."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dunlin.functions import buckets as B
from dunlin.functions.dates import months_crossed
from dunlin.functions.text import hms_seconds, is_test_loan_id, md5_lower64, percent_fraction
from dunlin.operators import attribution as A
from dunlin.operators import call_lists as CL
from dunlin.operators import calls as C
from dunlin.operators import funnel as FN
from dunlin.operators import ledger as L
from dunlin.operators import payments as PM
from dunlin.operators import pool as PL
from dunlin.operators import snapshot as S
from dunlin.operators import targets as TG
from dunlin.operators.relational import latest_per_key
from dunlin.plans import jobs
from dunlin.sources.schemas import SCHEMAS
from dunlin.sources.tables import Tables

D = dt.date


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_month_boundaries_crossed(spark):
    df = spark.createDataFrame([(D(2024, 1, 31), D(2024, 2, 1)), (D(2024, 1, 1), D(2024, 1, 31)), (D(2023, 12, 15), D(2024, 3, 1))], "a date, b date")
    assert [r[0] for r in df.select(months_crossed("a", "b")).collect()] == [1, 0, 3]


def test_md5_lower_64_bits(spark):
    assert one(spark, md5_lower64, "abc") == Decimal("15462616177412505458")


@pytest.mark.parametrize("text,seconds", [
    ("00:03:00", 180), ("1:2:3", 3723), ("00:1:5", 65), ("23:59:59", 86399),
    ("25:00:00", None), ("00:60:00", None), ("", None), ("n/a", None), (None, None), ("000:01:00", None),
])
def test_talk_time_text_to_seconds(spark, text, seconds):
    assert one(spark, hms_seconds, text) == seconds


@pytest.mark.parametrize("text,fraction", [
    ("26.08%", 0.2608), (" 9.2 %", 0.092), ("7.33", 0.0733), ("#REF!", None), ("NA", None), ("", None),
])
def test_percent_text_to_fraction(spark, text, fraction):
    got = one(spark, percent_fraction, text)
    assert got == pytest.approx(fraction) if fraction is not None else got is None


def test_test_like_loan_ids(spark):
    df = spark.createDataFrame([("LN123",), ("test0001",), ("LN00000001",), ("DUMMY99999",), ("Samp12345",), (None,)], "id string")
    assert [r[0] for r in df.filter(~is_test_loan_id("id")).collect()] == ["LN00000001"]


@pytest.mark.parametrize("raw,scenario,label,group,rank", [
    ("Current", "Current", "Current", "Current", 0),
    ("current", "Others", "Current", "Current", 0),
    ("Current to X", "Current to X", "Current to X", "Current to X", None),
    ("current to x", "Others", "Current To X", "Current To X", 1),
    ("1 to 29", "1 to 29 DPD", "1-29 DPD", "1-29 DPD", None),
    ("1-29 DPD", "Others", "1-29 DPD", "1-29 DPD", 2),
    ("120 to 149", "90 to 179 DPD", "120-149 DPD", "90-179 DPD", None),
    ("330-359 DPD", "Others", "330-359 DPD", "330-359 DPD", 13),
    ("210 to 239", "180 to 365 DPD", "210-239 DPD", "180-365 DPD", None),
    ("360+", "Write-off 365+", "Writeoff-365", "Writeoff-365", 14),
    ("CURRENT ", "Others", "CURRENT ", "CURRENT ", None),
    ("31 to 60", "Others", "31 to 60", "31 to 60", None),
])
def test_bucket_schemes(spark, raw, scenario, label, group, rank):
    r = spark.createDataFrame([(raw,)], "b string").select(
        B.scenario("b"), B.label("b"), B.group("b"), B.rank("b")).first()
    assert tuple(r) == (scenario, label, group, rank)


def test_bucket_normalisation(spark):
    df = spark.createDataFrame([("CURRENT ",), ("current to x",), ("1-29 DPD",), ("30 to 59",), (None,)], "b string")
    assert [r[0] for r in df.select(B.normalize("b")).collect()] == ["Current", "Current to X", "1 to 29", "30 to 59", None]


def test_latest_per_key_breaks_ties_on_remaining_columns(spark):
    df = spark.createDataFrame(
        [("a", 2, "z"), ("a", 2, "b"), ("a", 1, "a"), ("b", 1, None), ("b", 1, "x")], "k string, t int, v string")
    got = {r.k: (r.t, r.v) for r in latest_per_key(df, ["k"], [F.col("t").desc()]).collect()}
    assert got == {"a": (2, "b"), "b": (1, "x")}
    again = latest_per_key(latest_per_key(df, ["k"], [F.col("t").desc()]), ["k"], [F.col("t").desc()])
    assert sorted(again.collect()) == sorted(latest_per_key(df, ["k"], [F.col("t").desc()]).collect())


def _classify(spark, pos, tos, repo, liq, status, months, charges, bucket):
    pos, tos, charges = (None if v is None else Decimal(v) for v in (pos, tos, charges))
    df = spark.createDataFrame(
        [(pos, tos, repo, liq, status, months, charges, bucket)],
        "locked_pos decimal(18,2), locked_tos decimal(18,2), locked_repo_status string, "
        "locked_liquidation_status string, locked_status string, months_since_closure int, "
        "locked_charges_due decimal(18,2), bucket string")
    return S.classify_loan_status(df).first()["derived_status"]


@pytest.mark.parametrize("args,expected", [
    ((50, 500, "Y", None, "Active", 0, 0, "1 to 29"), "Repossessed"),
    ((5000, 5000, None, None, "Active", 0, 0, None), "Not Eligible"),
    ((5000, 5000, None, None, "Active", 0, 0, "30 to 59"), "Active"),
    ((5000, 5000, "N", "N", "Active", 0, 0, "360+"), "Write-off 365+"),
    ((5000, 50, "N", "Y", "Closed", 0, 0, "360+"), "Liquidated"),
    ((50, 500, "N", "N", "Closed", 2, 300, "Current"), "Tenure Closed - Charges Pending"),
    ((50, 500, "N", "N", "Early Settlement", 2, 300, "Current"), "Not Eligible"),
    ((50, 500, "N", "N", "Closed", 2, 100, "Current"), "Not Eligible"),
    ((5000, 5000, "N", "N", None, 0, 0, "Current"), "Not Eligible"),  # locked, but without a status
    ((None, None, None, None, None, None, None, "Current"), None),  # nothing locked
])
def test_derived_loan_status(spark, args, expected):
    assert _classify(spark, *args) == expected


def _payments(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["payments"])


def _pay(loan, txn, day, fee, pen, prin, intr, mode=None, feed="payment_data"):
    m = lambda x: None if x is None else Decimal(x)
    return (loan, txn, day, feed, mode, m(fee), m(pen), m(prin), m(intr), Decimal(1))


def test_first_charge_payment_skips_instalment_only_payments(spark):
    p = _payments(spark, [
        _pay("L1", "t1", D(2024, 3, 1), 0, 0, 500, 50),
        _pay("L1", "t2", D(2024, 3, 5), 40, None, 0, 0),
        _pay("L1", "t3", D(2024, 3, 9), 90, 0, 0, 0),
        _pay("L2", "t4", D(2024, 3, 2), 0, None, 500, None),
    ])
    got = [tuple(r) for r in PM.first_charge_payment(p).collect()]
    assert got == [("L1", D(2024, 3, 1), D(2024, 3, 5), Decimal("40.00"), Decimal("0.00"))]


def test_payment_mode_is_smallest_non_null(spark):
    p = _payments(spark, [
        _pay("L1", "a", D(2024, 3, 1), 1, 0, 0, 0, "UPI"),
        _pay("L1", "b", D(2024, 3, 1), 1, 0, 0, 0, "NACH"),
        _pay("L1", "c", D(2024, 3, 1), 1, 0, 0, 0, None),
        _pay("L2", "d", D(2024, 3, 1), 1, 0, 0, 0, None),
    ])
    got = {(r.loan_id): r.mode_of_payment for r in PM.payment_modes(p).collect()}
    assert got == {"L1": "NACH", "L2": None}


def test_merged_payments_prefer_first_feed(spark):
    p = _payments(spark, [
        _pay("L1", "t1", D(2024, 3, 1), 5, 0, 0, 0, "UPI", "payment_data_v2"),
        _pay("L1", "t1", D(2024, 3, 1), 6, 0, 0, 0, "UPI", "payment_data"),
        _pay("L1", "t1", D(2024, 3, 1), 6, 0, 0, 0, "UPI", "payment_data"),
    ])
    got = PM.merge_payments(p).collect()
    assert len(got) == 1 and got[0].fee_charges_portion_derived == Decimal("6.00")


def _ledger(spark, rows):
    cols = SCHEMAS["charge_ledger"].fieldNames()
    data = []
    for loan, day, feed, vals in rows:
        r = {c: None for c in cols}
        r.update(loan_id=loan, event_date=day, source_feed=feed, total_charges_till_date=Decimal(0),
                 total_charges_received_till_date=Decimal(0))
        r.update({k: Decimal(v) for k, v in vals.items()})
        data.append(tuple(r[c] for c in cols))
    return spark.createDataFrame(data, SCHEMAS["charge_ledger"])


def test_ledger_due_counts_null_as_zero_and_prefers_split_a(spark):
    led = _ledger(spark, [
        ("L1", D(2024, 3, 10), "split_b", {"bounce_till_date": 900}),
        ("L1", D(2024, 3, 10), "split_a", {"bounce_till_date": 500, "bounce_received_till_date": 200,
                                          "bounce_waiver_till_date": 50, "visit_received_monthly": 30}),
        ("L1", D(2024, 3, 2), "split_a", {"bounce_till_date": 100}),
        ("L2", D(2024, 3, 4), "split_b", {"fuel_received_till_date": 70}),
    ])
    got = {r.loan_id: (r.ledger_date, r.source_feed, r.charges_due, r.charges_collected) for r in L.reconcile_ledger(led).collect()}
    assert got["L1"] == (D(2024, 3, 10), "split_a", Decimal("250.00"), Decimal("30.00"))
    assert got["L2"][2] == Decimal("-70.00")


def _days_row(loan, day, dpd="Current", status="Active", partner="PartnerX", alloc="Current", repo="N", liq="N", pos=5000, tos=5000, loaded=None):
    loaded = loaded or dt.datetime.combine(day, dt.time(2)) + dt.timedelta(days=1)
    return (loan, day, partner, None, status, alloc, dpd, "ST", repo, liq, Decimal(pos), Decimal(tos), None, 0, None, None, loaded)


def test_lock_on_second_spreads_over_own_month(spark):
    rows = [_days_row("L1", D(2024, 2, 1) + dt.timedelta(days=i)) for i in range(32)]
    days = spark.createDataFrame(rows, SCHEMAS["loan_days"])
    loans = spark.createDataFrame([("L1", D(2027, 1, 1))], "loan_id string, maturity_date date")
    charges = spark.createDataFrame([], "loan_id string, event_date date, total_charges_due_till_date decimal(18,2)")
    month = S.lock_month_snapshot(days, loans, charges, 2, "month")
    legacy = S.lock_month_snapshot(days, loans, charges, 2, "loan")
    assert month.count() == 32 and legacy.count() == 64
    assert month.filter(F.col("locked_status").isNull()).count() == 0


def test_carry_month_start_takes_previous_row(spark):
    rows = [_days_row("L1", D(2024, 1, 30), "1 to 29"), _days_row("L1", D(2024, 1, 31), "30 to 59"),
            _days_row("L1", D(2024, 2, 1), "Current"), _days_row("L1", D(2024, 2, 2), "Current")]
    days = spark.createDataFrame(rows, SCHEMAS["loan_days"])
    got = {r.event_date: r.bucket for r in S.carry_month_start(days, D(2024, 1, 30), D(2024, 2, 28)).collect()}
    assert got == {D(2024, 1, 30): "1 to 29", D(2024, 1, 31): "30 to 59", D(2024, 2, 1): "30 to 59", D(2024, 2, 2): "Current"}
    first = S.carry_month_start(days, D(2024, 2, 1), D(2024, 2, 28)).filter(F.col("event_date") == D(2024, 2, 1)).first()
    assert first.bucket is None


def _fcp(spark, rows):
    return spark.createDataFrame(
        [(l, p.replace(day=1), p, Decimal(c), Decimal(0)) for l, p, c in rows],
        "loan_id string, payment_month date, payment_date date, charges_paid decimal(18,2), emi_paid decimal(18,2)")


def _ai_days(spark, rows):
    return spark.createDataFrame(
        [(l, d, a, p, 1, dur) for l, d, a, p, dur in rows],
        "loan_id string, call_date date, answered_flag int, ptp_flag int, rpc_flag int, total_duration bigint")


def _manual_days(spark, rows):
    return spark.createDataFrame(
        [(l, d, a, p, 1, t) for l, d, a, p, t in rows],
        "loan_id string, call_date date, answered_flag int, ptp_flag int, rpc_flag int, total_talk_seconds bigint")


def test_lookback_windows_differ_by_channel(spark):
    pay = _fcp(spark, [("L1", D(2024, 3, 3), 10), ("L2", D(2024, 3, 20), 10), ("L3", D(2024, 3, 20), 10), ("L4", D(2024, 3, 20), 10)])
    ai = _ai_days(spark, [("L1", D(2024, 2, 28), 1, 0, 30), ("L2", D(2024, 3, 12), 1, 0, 30), ("L3", D(2024, 3, 13), 1, 0, 30),
                          ("L4", D(2024, 3, 21), 1, 0, 30), ("L3", D(2024, 3, 15), 0, 0, 30)])
    mn = _manual_days(spark, [("L1", D(2024, 2, 28), 1, 0, 30), ("L2", D(2024, 3, 12), 1, 0, 30), ("L3", D(2024, 3, 13), 1, 0, 30),
                              ("L4", D(2024, 3, 21), 1, 0, 30)])
    a = {r.loan_id: r.ai_call_date for r in A.last_touch_ai(pay, ai).collect()}
    m = {r.loan_id: r.manual_call_date for r in A.last_touch_manual(pay, mn).collect()}
    assert a == {"L1": D(2024, 2, 28), "L2": D(2024, 3, 12), "L3": D(2024, 3, 13), "L4": None}
    assert m == {"L1": None, "L2": None, "L3": D(2024, 3, 13), "L4": None}


def test_same_day_call_after_payment_still_counts(spark):
    pay = _fcp(spark, [("L1", D(2024, 3, 5), 10)])
    ai = _ai_days(spark, [("L1", D(2024, 3, 5), 1, 1, 30), ("L1", D(2024, 3, 1), 1, 0, 99)])
    r = A.last_touch_ai(pay, ai).first()
    assert (r.ai_call_date, r.ai_ptp_flag, r.ai_total_duration, r.days_to_ai_call) == (D(2024, 3, 5), 1, 30, 0)


@pytest.mark.parametrize("ai,manual,mode,expected", [
    ((D(2024, 3, 15), 1, 30), (D(2024, 3, 19), 0, 60), "UPI", "ai"),
    ((D(2024, 3, 19), 1, 30), (D(2024, 3, 19), 1, 60), "UPI", "manual"),
    ((D(2024, 3, 19), 1, 30), (D(2024, 3, 19), 1, 30), "UPI", "No one"),
    ((D(2024, 3, 18), 0, 30), (D(2024, 3, 19), 0, 10), "UPI", "manual"),
    ((D(2024, 3, 19), 1, 30), None, "Online-NACH", "No one"),
    ((D(2024, 3, 19), 1, 30), None, None, "ai"),
    (None, (D(2024, 3, 19), 0, 5), "UPI", "manual"),
    (None, None, "UPI", "No one"),
])
def test_channel_arbitration(spark, ai, manual, mode, expected):
    p = D(2024, 3, 20)
    a = spark.createDataFrame(
        [("L1", p.replace(day=1), p, Decimal(10), Decimal(0), ai and ai[0], ai and ai[1], 1, ai and ai[2], ai and (p - ai[0]).days)],
        "loan_id string, payment_month date, payment_date date, charges_paid decimal(18,2), emi_paid decimal(18,2), "
        "ai_call_date date, ai_ptp_flag int, ai_rpc_flag int, ai_total_duration bigint, days_to_ai_call int")
    m = spark.createDataFrame(
        [("L1", p.replace(day=1), p, Decimal(10), Decimal(0), manual and manual[0], manual and manual[1], 1, manual and manual[2],
          manual and (p - manual[0]).days)],
        "loan_id string, payment_month date, payment_date date, charges_paid decimal(18,2), emi_paid decimal(18,2), "
        "manual_call_date date, manual_ptp_flag int, manual_rpc_flag int, manual_talk_seconds bigint, days_to_manual_call int")
    modes = spark.createDataFrame([("L1", p, mode)], "loan_id string, transaction_date date, mode_of_payment string")
    assert A.arbitrate_channels(a, m, modes).first().payment_attribution == expected


@pytest.mark.parametrize("emi,charges,inst,due,expected", [
    (0, 0, 100, 50, "NOT_RECOVERED"),
    (100, 50, 100, 50, "FULL_RECOVERY"),
    (100, 10, 100, 50, "PARTIAL_RECOVERY"),
    (50, 0, 100, 50, "PARTIAL_RECOVERY"),
    (50, 10, 100, 50, "NOT_RECOVERED"),
])
def test_recovery_by_amount_rules(spark, emi, charges, inst, due, expected):
    df = spark.createDataFrame([(emi, charges, inst, due)], "e int, c int, i int, d int")
    assert df.select(A.recovery_type(F.col("e"), F.col("c"), F.col("i"), F.col("d"))).first()[0] == expected


@pytest.mark.parametrize("paid,due,expected", [(1, 99, "FULL_RECOVERY"), (1, 100, None), (1, 101, "PARTIAL_RECOVERY"), (0, 101, "NOT_RECOVERED"), (0, 50, None)])
def test_recovery_by_flag_rules(spark, paid, due, expected):
    df = spark.createDataFrame([(paid, due)], "p int, d int")
    assert df.select(CL.recovery_by_flag(F.col("p"), F.col("d"))).first()[0] == expected


def test_daily_target_curve(spark):
    wide = spark.createDataFrame(
        [("N", 1, "B", 1, "Apr-26", 1, 0.2, 0.0, 0.5, 0.0, 0.8, 0.0)],
        "region string, region_sort int, bucket string, bucket_sort int, month string, month_sort int, "
        "r10 double, rb10 double, r20 double, rb20 double, rme double, rbme double")
    got = {r.target_date.day: r.res_pct for r in TG.interpolate_targets(wide, D(2026, 4, 1)).collect()}
    assert len(got) == 30
    expect = {1: 0.0, 10: 0.18, 11: 0.20, 20: 0.47, 21: 0.50, 29: 0.74, 30: 0.80}
    for d, v in expect.items():
        assert got[d] == pytest.approx(v)


def test_checkpoint_pivot_takes_maximum_and_zero_fills(spark):
    t = spark.createDataFrame(
        [("N", 1, "B", 1, "Apr-26", 1, "10th", "Res%", "10%"), ("N", 1, "B", 1, "Apr-26", 1, "10th", "Res%", "12%"),
         ("N", 1, "B", 1, "Apr-26", 1, "20th", "Res%", "#REF!"), ("N", 1, "B", 1, "Apr-26", 1, "Month End", "RB%", " 7.5 %")],
        SCHEMAS["aop_targets"])
    r = TG.pivot_checkpoints(t).first()
    assert (r.r10, r.r20, r.rbme, r.rme) == (pytest.approx(0.12), 0.0, pytest.approx(0.075), 0.0)


def test_debit_status_prefers_success_and_clamps_to_month_end(spark):
    p = spark.createDataFrame(
        [("L1", "Jan-2024", D(2024, 1, 31), 1, "NACH"), ("L1", "Jan-2024", D(2024, 1, 31), 0, "NACH"),
         ("L1", "Jan-2024", D(2024, 1, 31), None, "NACH")], SCHEMAS["debit_presentations"])
    got = PL.debit_status(p).collect()
    days = sorted(r.day for r in got)
    assert days[0] == D(2024, 1, 31) and days[-1] == D(2024, 2, 28) and len(days) == 29
    assert {r.debit_status for r in got} == {"ACCEPTED"}


def test_null_subrogated_id_empties_secondary_pool(spark):
    days = spark.createDataFrame(
        [_days_row("L1", D(2024, 3, 2), partner="PartnerY"), _days_row("L2", D(2024, 3, 2), partner="PartnerZ")], SCHEMAS["loan_days"])
    ids = spark.createDataFrame([("L1",), (None,)], "loan_id string")
    assert PL.secondary_pool(days, None, ids, D(2024, 3, 2)).count() == 0
    kept = PL.secondary_pool(days, None, ids, D(2024, 3, 2), ignore_null_exclusions=True).collect()
    assert [r.loan_id for r in kept] == ["L2"]


def test_settlement_feed_liquidates_from_its_date(spark):
    days = spark.createDataFrame([_days_row("L1", D(2024, 3, 2), partner="PartnerY", repo="Y")], SCHEMAS["loan_days"])
    ids = spark.createDataFrame([], "loan_id string")
    feed = spark.createDataFrame([("L1", "Payment Settled", "1/3/2024")], "loan_id string, final_status string, date_of_settlement string")
    assert PL.secondary_pool(days, feed, ids, D(2024, 3, 2)).first().pool_class == PL.LIQUIDATED
    later = spark.createDataFrame([("L1", "Payment Settled", "05/03/2024")], "loan_id string, final_status string, date_of_settlement string")
    assert PL.secondary_pool(days, later, ids, D(2024, 3, 2)).first().pool_class == PL.REPOSSESSED


def test_primary_pool_classes(spark):
    days = spark.createDataFrame([
        _days_row("E", D(2024, 3, 2)), _days_row("R", D(2024, 3, 2), repo="Y"),
        _days_row("Q", D(2024, 3, 2), repo="Y", liq="Y", status="Closed"),
        _days_row("S", D(2024, 3, 2), pos=50), _days_row("X", D(2024, 3, 2), liq=""),
        _days_row("Y", D(2024, 3, 2), repo=None, liq=None, status="Write off 365"),
    ], SCHEMAS["loan_days"])
    got = {r.loan_id: r.pool_class for r in PL.primary_pool(days, D(2024, 3, 2)).collect()}
    assert got == {"E": PL.ELIGIBLE, "R": PL.REPOSSESSED, "Q": PL.LIQUIDATED, "Y": PL.ELIGIBLE}


def test_roll_rate_rules(spark):
    rows = [
        ("a", "PartnerX", "1.Eligible_Pool", "Active", "360+", "360+", "RF"),
        ("b", "PartnerX", "1.Eligible_Pool", "Active", "1 to 29", "30 to 59", "RF"),
        ("c", "PartnerX", "1.Eligible_Pool", "Active", "30 to 59", "1-29 DPD", "RB"),
        ("d", "PartnerZ", "1.Eligible_Pool", "Active", "30 to 59", "30 to 59", "ST"),
        ("e", "PartnerY", "1.Eligible_Pool", "Active", "30 to 59", "30 to 59", "ST"),
        ("f", "PartnerX", "1.Eligible_Pool", "Active", "30 to 59", "Current", "RB"),
        ("g", "PartnerX", "1.Eligible_Pool", "Active", "30 to 59", "60 to 89", "SR"),
        ("h", "PartnerY", "2.Repossessed", "Active", "30 to 59", "60 to 89", "RF", "Y", "N"),
        ("l", "PartnerY", "1.Eligible_Pool", "Active", "30 to 59", "60 to 89", "RF", "N", "Y"),
        ("m", "PartnerY", "2.Repossessed", "Active", "30 to 59", "60 to 89", "ST", "N", "N"),
        ("n", "PartnerX", "1.Eligible_Pool", "Active", "30 to 59", "60 to 89", "ST", "Y", "N"),
        ("i", "PartnerY", "1.Eligible_Pool", "Subrogated", "30 to 59", None, "RB"),
        ("j", "PartnerX", "1.Eligible_Pool", "Active", "current to x", "1 to 29", "RB"),
        ("k", "PartnerX", "1.Eligible_Pool", "Active", "1 to 29", "Current to X", "RF"),
    ]
    rows = [r if len(r) == 9 else (*r, "N", "N") for r in rows]
    df = spark.createDataFrame(rows, "loan_id string, partner_name string, pool_class string, pool_status string, opening_dpd string, "
                                     "current_dpd string, source_roll_rate string, repo_status string, liquidation_status string")
    got = {r.loan_id: r.roll_rate for r in PL.classify_roll_rate(df).collect()}
    assert got == {"a": "Roll-forward", "b": "Roll-forward", "c": "Roll-back", "d": "Roll-forward", "e": "Stable",
                   "f": "Normal", "g": "Stable", "h": "Stable", "i": "RB", "j": "Roll-forward", "k": "Roll-back",
                   "l": "Stable", "m": "Roll-forward", "n": "Roll-forward"}
    raw = {r.loan_id: r.roll_rate for r in PL.classify_roll_rate(df, normalize_buckets=False).collect()}
    assert raw["b"] == "RF"


def test_call_list_rules(spark):
    sched = spark.createDataFrame([
        ("A", 1, D(2024, 3, 5), Decimal(100), None, None, None),
        ("B", 1, D(2024, 2, 5), Decimal(100), None, None, D(2024, 3, 2)),
        ("B", 2, D(2024, 3, 5), Decimal(100), None, None, None),
        ("C", 1, D(2024, 3, 25), Decimal(100), None, None, None),
    ], SCHEMAS["schedule"])
    # Applicant names and numbers are made up for the test.
    loans = spark.createDataFrame([
        (l, dt.datetime(2024, 1, 1), "PartnerX", "PartnerX", f"name {l}", "9999999999", None, None, None, 5, None, D(2023, 1, 1), None, 24, "Active", "m")
        for l in "ABC"], SCHEMAS["loans"])
    days = spark.createDataFrame([_days_row(l, D(2024, 3, 19), "1 to 29") for l in "ABC"], SCHEMAS["loan_days"])
    ledger = spark.createDataFrame([(l, D(2024, 3, 1), Decimal(500)) for l in "ABC"], "loan_id string, ledger_month date, charges_due decimal(18,2)")
    inst = CL.current_instalments(sched, D(2024, 3, 20))
    hard = CL.call_list(inst, loans, days, ledger, "hard", D(2024, 3, 20))
    assert [r.loan_id for r in hard.collect()] == ["A"]


def test_agent_calls_keep_last_delivery(spark):
    calls = spark.createDataFrame([
        ("S1", "L1", "+919999999999", D(2024, 3, 1), dt.datetime(2024, 3, 2, 10), "CONNECTED", "00:00:06", "RPC"),
        ("S1", "L1", "+919999999999", D(2024, 3, 1), dt.datetime(2024, 3, 3, 10), "CONNECTED", "00:00:06", "Promise To Pay"),
        ("S2", "L1", "9999999999", D(2024, 3, 1), dt.datetime(2024, 3, 3, 12), "CONNECTED", "00:00:06", "rpc"),
        ("S3", "L1", "9999999999", D(2024, 3, 1), None, "CONNECTED", "00:00:30", "rpc"),
        ("S3", "L1", "9999999999", D(2024, 3, 1), dt.datetime(2024, 3, 4, 12), "CONNECTED", "00:00:30", "rpc"),
    ], SCHEMAS["agent_calls"])
    parsed = C.parse_agent_calls(calls)
    assert parsed.count() == 3 and parsed.filter(F.col("shoot_id") == "S3").first().call_start_time is None
    d = C.manual_call_days(parsed).collect()
    assert len(d) == 1
    r = d[0]
    assert (r.call_date, r.connected_flag, r.answered_flag, r.rpc_flag, r.ptp_flag, r.total_talk_seconds) == (D(2024, 3, 3), 1, 0, 1, 1, 12)


def test_voice_call_parsing_quarantines_and_dedups(spark):
    # Call log payloads below are made up for the test.
    md = '{"campaignId":"CHG_BOT_C1","callDuration":9.5,"phone":"h1","dynamicVariables":{"loan_id":"","loan_Id":"L1","phone":"919876543210"}}'
    ri = '{"data":{"Payment Intent Classification":{"value":"YES"},"Right Party Contact":{"value":true},"Refusal to Pay Classification":{"value":"Job Loss"}}}'
    calls = spark.createDataFrame([
        (dt.datetime(2024, 3, 1, 19, 0), "text_evaluation", md, ri),
        (dt.datetime(2024, 3, 1, 19, 0), "voice_analysis", md, ri),
        (dt.datetime(2024, 3, 1, 20, 0), "voice_analysis", md, '{"data": '),
        (dt.datetime(2024, 3, 1, 20, 0), "voice_analysis", '{"campaignId": ', ri),
        (dt.datetime(2024, 3, 1, 20, 0), "voice_analysis", '[1, 2]', ri),
    ], SCHEMAS["voice_calls"])
    good, bad = C.parse_voice_calls(calls)
    assert bad.count() == 2
    rows = sorted(good.collect(), key=lambda r: r.ptp_value)
    assert len(rows) == 2
    assert rows[1].call_date == D(2024, 3, 2) and rows[1].loan_id == "L1" and rows[1].campaign_id == "chg_bot_c1"
    assert rows[1].call_duration == 10 and rows[1].answered == 1 and rows[1].phone == "9876543210"
    assert (rows[1].ptp_value, rows[1].rpc, rows[1].refusal_reason) == ("YES", True, "Job Loss")
    assert (rows[0].ptp_value, rows[0].rpc) == ("NA", None)
    days = C.ai_call_days(good).collect()
    assert len(days) == 1 and days[0].total_duration == 20 and days[0].job_loss_flag == 1 and days[0].ptp_flag == 1


def test_attempt_parsing_reads_either_key(spark):
    a = spark.createDataFrame([
        ("chg_bot_c1", dt.datetime(2024, 3, 1, 19), '{"loan_id":"","loan_Id":"L1","contact_string":"1"}', '{"callRecordLogList":[{},{}]}'),
        ("chg_bot_c1", dt.datetime(2024, 3, 1, 19), '{"loan_id":"","loan_Id":"L1","contact_string":"1"}', '{"callRecordLogList":[{},{}]}'),
        ("chg_bot_c1", dt.datetime(2024, 3, 1, 10), '{"loan_id":"L2","contact_string":"2"}', None),
        ("chg_bot_c1", dt.datetime(2024, 3, 1, 10), 'not json', None),
    ], SCHEMAS["call_attempts"])
    good, bad = C.parse_call_attempts(a)
    assert bad.count() == 1
    got = sorted((r.loan_id, r.attempts, r.attempt_date) for r in good.collect())
    assert got == [("L1", 2, D(2024, 3, 1)), ("L2", None, D(2024, 3, 1))]
    days = {r.loan_id: (r.call_month, r.attempt_days) for r in C.ai_attempt_days(good).collect()}
    assert days == {"L1": (D(2024, 3, 1), 1), "L2": (D(2024, 3, 1), 1)}


def test_funnel_segments_multiply(spark):
    a = spark.createDataFrame([("chg_bot_c1", dt.datetime(2024, 3, 1, 10), D(2024, 3, 1), "L1", "p1", 2),
                               ("CHG_BOT_C2", dt.datetime(2024, 3, 1, 11), D(2024, 3, 1), "L1", "p1", None)],
                              "campaign_id string, created_at timestamp_ntz, attempt_date date, loan_id string, phone string, attempts int")
    seg = spark.createDataFrame([("L1", "Low", D(2024, 3, 1)), ("L1", "Low", D(2024, 3, 1)), ("L1", "High", D(2024, 3, 1))], SCHEMAS["segments"])
    got = {r.new_segments: r.attempts for r in FN_attempts(a, seg)}
    assert got == {"Low": 4, "High": 2}


def FN_attempts(a, seg):
    from dunlin.operators.funnel import funnel_attempts
    return funnel_attempts(a, seg).collect()


def test_attempt_clock_and_latest_segment_options(spark):
    from dunlin.operators.funnel import funnel_attempts
    a = spark.createDataFrame([("chg_bot_c1", dt.datetime(2024, 3, 31, 19, 0), D(2024, 3, 31), "L1", "p1", 1)],
                              "campaign_id string, created_at timestamp_ntz, attempt_date date, loan_id string, phone string, attempts int")
    seg = spark.createDataFrame([("L1", "Low", D(2024, 3, 1)), ("L1", "High", D(2024, 3, 15)), ("L1", "Apr", D(2024, 4, 1))], SCHEMAS["segments"])
    utc = {(r.attempt_date, r.new_segments) for r in funnel_attempts(a, seg).collect()}
    assert utc == {(D(2024, 3, 31), "Low"), (D(2024, 3, 31), "High")}
    local = {(r.attempt_date, r.new_segments) for r in funnel_attempts(a, seg, attempt_clock="local").collect()}
    assert local == {(D(2024, 4, 1), "Apr")}
    latest = {(r.attempt_date, r.new_segments) for r in funnel_attempts(a, seg, latest_segment=True).collect()}
    assert latest == {(D(2024, 3, 31), "High")}


def test_hand_kept_sheet_reads_from_csv(spark, tmp_path):
    from dunlin.sources.tables import read_feed
    # A made-up plan sheet for the test.
    p = tmp_path / "aop.csv"
    p.write_text("region,region_sort,bucket,bucket_sort,month,month_sort,checkpoint,metric,value\n"
                 "North,1,Current,1,Apr-26,1,10th,Res%,26.08%\nNorth,x,Current,1,Apr-26,1,20th,Res%,30%\n")
    df = read_feed(spark, str(p), "aop_targets", "csv", header=True)
    r = TG.pivot_checkpoints(df.filter(F.col("region_sort").isNotNull())).first()
    assert r.r10 == pytest.approx(0.2608)
    assert df.filter(F.col("region_sort").isNull()).count() == 1


def test_visits_full_join_keeps_visit_only_loans(spark):
    alloc = spark.createDataFrame(
        [("L1", "E1", "app", "Inhouse Field", "ALLOCATED", "Field Agent", dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1))],
        SCHEMAS["field_allocations"])
    visits = spark.createDataFrame(
        [("L2", "collect", D(2024, 3, 1), "done", dt.datetime(2024, 3, 3), "ptp", "ok", "A", dt.datetime(2024, 3, 3))],
        "loan_id string, visit_purpose string, allocation_month date, visit_status string, visit_date_time timestamp_ntz, "
        "agent_marked_status string, remarks string, author string, created timestamp_ntz")
    got = {r.loan_id: (r.agency, r.visit_status) for r in PL.agent_assignment(alloc, visits=visits).collect()}
    assert got == {"L1": ("Inhouse", None), "L2": (None, "done")}


def test_staff_managers_join_on_tagged_key(spark):
    alloc = spark.createDataFrame([
        ("L1", "E1", "app", "Inhouse Field", "ALLOCATED", "Field Agent", dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1)),
        ("L2", "E9", "app", " Agency North ", "ALLOCATED", "Field Agent", dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1)),
    ], SCHEMAS["field_allocations"])
    # Staff names below are made up for the test.
    staff = spark.createDataFrame([
        ("inhouse", "Inhouse", "E1", "Asha", "m1", "r1", "n1"),
        ("agency", "agency north", "E5", "Ravi", "m2", "r2", "n2"),
    ], "case_type string, agency_team string, employee_id string, emp_name string, acm_name string, rcm_name string, ncm_name string")
    got = {r.loan_id: r.acm_name for r in PL.agent_assignment(alloc, staff).collect()}
    assert got == {"L1": "m1", "L2": "m2"}


def test_attempt_rows_repeat_once_and_bad_payloads_are_quarantined(spark):
    # Made-up dial-attempt log rows.
    t = dt.datetime(2024, 3, 5, 10, 0)
    rows = [
        ("c1", t, '{"loan_id": "L1", "contact_string": "9990001111"}', '{"callRecordLogList": [1, 2]}'),
        ("c1", t, '{"loan_id": "L1", "contact_string": "9990001111"}', '{"callRecordLogList": [1, 2]}'),
        ("c1", t, '{"loan_id": "L1", "contact_string": "9990001111"}', '{"callRecordLogList": [3, 4]}'),
        ("c1", t, '{"loan_Id": "L2", "loan_id": ""}', None),
        ("c1", t, "[1, 2]", '{"callRecordLogList": []}'),
        ("c1", t, "[1, 2]", '{"callRecordLogList": []}'),
        ("c1", t, "[1, 2]", "not json"),
        ("c2", t, "", None),
    ]
    raw = spark.createDataFrame(rows, SCHEMAS["call_attempts"])
    good, bad = C.parse_call_attempts(raw)
    got = sorted((r.campaign_id, r.loan_id, r.phone, r.attempts) for r in good.collect())
    assert got == [("c1", "L1", "9990001111", 2), ("c1", "L1", "9990001111", 2), ("c1", "L2", None, None)]
    assert sorted((r.campaign_id, r.request_data) for r in bad.collect()) == [("c1", "[1, 2]"), ("c1", "[1, 2]"), ("c2", "")]
    # Dropping repeats after parsing equals parsing the distinct raw rows.
    want_good, want_bad = C.parse_call_attempts(raw.distinct(), dedup=False)
    assert sorted(good.collect()) == sorted(want_good.collect())
    assert sorted(bad.collect()) == sorted(want_bad.collect())


def test_parsed_payloads_keep_every_row_and_null_bad_text(spark):
    from dunlin.functions import json as J
    # Made-up payload texts, including empty, malformed and NULL ones.
    texts = ['{"a": {"b": 1}, "A": 2}', "", "{not json", None, "[1, 2]", '{"a": {"b": "x"}}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, txt string")
    out = J.with_parsed(df, "id", "txt", _v="txt").select(
        "id", J.is_object("txt", F.col("_v")).alias("ok"), J.get(F.col("_v"), "$.a.b", "int").alias("b"),
        J.get(F.col("_v"), "$.A", "int").alias("upper_a"),
    )
    got = {r.id: (r.ok, r.b, r.upper_a) for r in out.collect()}
    assert got == {0: (True, 1, 2), 1: (False, None, None), 2: (False, None, None), 3: (False, None, None),
                   4: (False, None, None), 5: (True, None, None)}


def test_roll_rates_of_written_off_loans(spark):
    def month(loan, opening, closing):
        return {**dict.fromkeys(SCHEMAS["loan_days"].names), "loan_id": loan, "event_date": D(2024, 3, 31), "allocation_dpd_bracket": opening, "current_dpd": closing}

    days = spark.createDataFrame([month("in", "330 to 359", "360+"), month("out", "360+", "30 to 59"), month("within", "360+", "360+"), month("none", "Current to X", "360+")], SCHEMAS["loan_days"])
    found = {(r.opening_bucket, r.closing_bucket): r.movement for r in S.roll_rate_matrix(days).collect()}
    assert found == {
        ("330-359 DPD", "Writeoff-365"): "Roll-forward", ("Writeoff-365", "30-59 DPD"): "Roll-back",
        ("Writeoff-365", "Writeoff-365"): "Roll-forward", ("Current to X", "Writeoff-365"): None,
    }


def test_funnel_counts_each_attempt_once(spark):
    day = D(2024, 3, 1)
    attempts = spark.createDataFrame([("1", "A", day, "Low", 3), ("1", "A", day, None, 2), ("1", "B", day, "Low", 1)], "phone string, loan_id string, attempt_date date, new_segments string, attempts long")
    connects = [("h", "A", day, "Low", 1, 30, 1, 0), ("h2", "A", day, "Low", 2, 5, 0, 1), ("h", "A", day, None, 1, 9, 0, 0), ("h", "C", day, "Low", 7, 7, 7, 7)]
    connects = spark.createDataFrame(connects, "phone_hash string, loan_id string, call_date date, new_segments string, answered_calls long, talk_time long, rpc_calls long, ptp_calls long")
    names = spark.createDataFrame([("1", "h"), ("1", "h2")], "phone string, phone_hash string")
    resolution = spark.createDataFrame([("A", day, day, None, "unpaid")], "loan_id string, due_month date, first_due_date date, first_payment_date date, resolution string")
    found = FN.calling_funnel(attempts, connects, names, resolution).collect()
    assert sorted((r.loan_id, str(r.new_segments), r.attempts, r.talk_time, r.resolution) for r in found) == [
        ("A", "Low", 3, 35, "unpaid"), ("A", "None", 2, 9, "unpaid"), ("B", "Low", 1, None, None),
    ]


def test_funnel_attempts_add_up(spark, sf001):
    parsed, _ = C.parse_call_attempts(Tables(spark, sf001).call_attempts)
    alone = FN.funnel_attempts(parsed, Tables(spark, sf001).segments, attempt_clock="local")
    assert jobs.calling_funnel(spark, sf001).agg(F.sum("attempts")).first() == alone.agg(F.sum("attempts")).first()


def test_bot_attribution_has_refusals_and_month_totals(spark, sf001):
    found = jobs.ai_attribution(spark, sf001)
    assert {"salary_issue_days", "grievance_days", "applicant_name", "maturity_date", "emi_date"} <= set(found.columns)
    totals = found.groupBy("call_month").agg(F.sum("charges_paid").alias("paid"), F.first("total_charges_paid").alias("total"))
    assert totals.where("coalesce(paid, 0) != total").count() == 0
