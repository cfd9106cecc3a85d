"""Management reports over the published facts: money, calls, plan and delinquency, side by side.

Each report reduces every feed to its own grain before joining, so no join
multiplies rows, and a loan that is called or pays all day counts as its
contract with the reader says: once a day, once a month or by amount.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.config import DEFAULT
from dunlin.functions import buckets as B
from dunlin.functions.dates import month_start, months_crossed
from dunlin.operators.attribution import attribute_channel
from dunlin.operators.calls import REFUSAL_REASONS
from dunlin.operators.ledger import charges_collected_expr, month_end_rows
from dunlin.operators.relational import asof_forward, latest_per_key
from dunlin.operators.snapshot import month_end_days
from dunlin.sources.schemas import CHARGE_TYPES

# Rank of the first plan bucket that is 30 or more days past due.
OVERDUE_30_RANK = 3


def _money(c: Column | str) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0)).cast("decimal(28,2)")


def _ratio(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, NULL when ``whole`` is 0."""
    whole = whole.cast("double")
    return F.when(whole != 0, part.cast("double") / whole)


def _charges() -> Column:
    return _money("fee_charges_portion_derived") + _money("penalty_charges_portion_derived")


def _stacked(parts: list[DataFrame], keys: list[str], measures: dict[str, str]) -> DataFrame:
    """Sum measures that come from several feeds into one row per key; a feed without rows counts as 0."""
    rows = [
        p.select(*keys, *((F.col(m) if m in p.columns else F.lit(0)).cast(t).alias(m) for m, t in measures.items()))
        for p in parts
    ]
    sums = (F.coalesce(F.sum(m), F.lit(0)).cast(t).alias(m) for m, t in measures.items())
    return reduce(DataFrame.unionByName, rows).groupBy(*keys).agg(*sums)


def lookup(entries: DataFrame, key: str, *values: str) -> DataFrame:
    """``entries`` by their ``key`` without case and outer spaces; of several that fit, the first in code-point order."""
    first = entries.where(F.col(key).isNotNull()).groupBy(F.lower(F.trim(key)).alias("_key")).agg(
        F.min(F.struct(key, *values)).alias("_entry")
    )
    return first.select("_key", *(F.col(f"_entry.{v}").alias(v) for v in values))


def _look_up(rows: DataFrame, column: str, entries: DataFrame, how: str, **names: str) -> DataFrame:
    """Join looked-up values under new names (``name=value``)."""
    found = entries.select("_key", *(F.col(v).alias(n) for n, v in names.items()))
    return rows.join(found, F.lower(F.trim(F.col(column))) == F.col("_key"), how).drop("_key")


# --------------------------------------------------------------------------- charges


def charge_recovery_by_type(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Charges accrued, received, waived and still due per partner, month and charge type.

    ``ledger`` gives one month-end row per loan; ``loans`` is the current loan
    master, and loans missing there come under a NULL partner.  All types are
    summed in one pass and turned into rows afterwards.
    """
    parts = {"accrued": "till_date", "received": "received_till_date", "waived": "waiver_till_date", "received_in_month": "received_monthly"}
    rows = month_end_rows(ledger).join(loans.select("loan_id", "partner_name"), "loan_id", "left")

    def sums(t: str) -> Column:
        due = _money(f"{t}_till_date") - _money(f"{t}_received_till_date") - _money(f"{t}_waiver_till_date")
        return F.struct(
            F.lit(t).alias("charge_type"),
            *(F.sum(_money(f"{t}_{c}")).cast("decimal(28,2)").alias(name) for name, c in parts.items()),
            F.count(F.when(due > 0, 1)).alias("loans_due"),
        )

    each = rows.groupBy("partner_name", "ledger_month").agg(F.array(*map(sums, CHARGE_TYPES)).alias("types"))
    each = each.select("partner_name", "ledger_month", F.inline("types"))
    return each.select(
        "partner_name", "ledger_month", "charge_type", "accrued", "received", "waived",
        (F.col("accrued") - F.col("received") - F.col("waived")).cast("decimal(28,2)").alias("due"),
        "received_in_month", "loans_due",
        _ratio(F.col("received"), F.col("accrued") - F.col("waived")).alias("recovery_rate"),
    )


def reconcile_charge_receipts(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Charges paid by the payment feeds against charges booked in the ledger, per loan and month.

    ``payments`` are merged payments, one row per transaction.  Loan-months where
    both sides are 0 are left out.
    """
    paid = payments.groupBy("loan_id", month_start("transaction_date").alias("month")).agg(F.sum(_charges()).alias("paid"))
    booked = month_end_rows(ledger).select("loan_id", F.col("ledger_month").alias("month"), charges_collected_expr().alias("booked"))
    both = _stacked([paid, booked], ["loan_id", "month"], {"paid": "decimal(28,2)", "booked": "decimal(28,2)"})
    status = (
        F.when(F.col("paid") == F.col("booked"), "matched").when(F.col("booked") == 0, "not booked")
        .when(F.col("paid") == 0, "not paid").otherwise("different")
    )
    return both.where("paid != 0 OR booked != 0").select(
        "loan_id", "month", "paid", "booked", (F.col("paid") - F.col("booked")).cast("decimal(28,2)").alias("difference"),
        status.alias("status"),
    )


# --------------------------------------------------------------------------- calls


def refusal_reason_outcomes(call_days: DataFrame, payments: DataFrame) -> DataFrame:
    """Why borrowers refused to pay the bot each month, and how many paid charges afterwards all the same.

    ``call_days`` are bot call days with their refusal flags, ``payments`` merged
    payments.  A loan that gave several reasons counts under each; it has paid
    when its last charge payment of the month is not before its first such day.
    """
    reasons = F.array(*(F.when(F.col(flag) == 1, F.lit(reason)) for reason, flag in REFUSAL_REASONS.items()))
    given = call_days.select("loan_id", "call_month", "call_date", F.explode(F.array_compact(reasons)).alias("refusal_reason"))
    given = given.groupBy("loan_id", "call_month", "refusal_reason").agg(F.count(F.lit(1)).alias("days"), F.min("call_date").alias("first_day"))
    last = payments.where(_charges() > 0).groupBy("loan_id", month_start("transaction_date").alias("call_month")).agg(
        F.max("transaction_date").alias("last_paid")
    )
    return given.join(last, ["loan_id", "call_month"], "left").groupBy("call_month", "refusal_reason").agg(
        F.sum("days").alias("refusal_days"), F.count(F.lit(1)).alias("loans"),
        F.count(F.when(F.col("last_paid") >= F.col("first_day"), 1)).alias("loans_paid"),
    )


def collector_productivity(
    calls: DataFrame, teams: DataFrame, touched: DataFrame, modes: DataFrame, prior_status: DataFrame,
    answer_seconds: int = DEFAULT.answer_seconds,
) -> DataFrame:
    """Loans given, answered days, promise days and charges collected per calling agency and month.

    ``calls`` are parsed agency calls and ``teams`` names the agency of each; a
    call without one comes under a NULL agency.  ``touched`` are payments with
    their last agency call day.  A payment credited to agency calling goes, whole,
    to the agency of the latest answered call of that day.
    """
    agency = F.nullif(F.lower(F.trim("agency")), F.lit(""))
    named = calls.where(F.col("loan_id").isNotNull()).join(teams.select("shoot_id", agency.alias("agency")), "shoot_id", "left")
    answered = F.coalesce(F.col("talk_seconds") >= answer_seconds, F.lit(False))

    given = named.groupBy("agency", month_start("allocation_month").alias("month")).agg(F.countDistinct("loan_id").alias("loans_allocated"))
    days = named.where(F.col("call_date").isNotNull()).groupBy("agency", "loan_id", "call_date").agg(
        F.max(answered.cast("int")).alias("answered"), F.max("ptp").alias("promised")
    )
    days = days.groupBy("agency", month_start("call_date").alias("month")).agg(
        F.sum("answered").alias("answered_days"), F.sum("promised").alias("promise_days")
    )

    last_call = latest_per_key(
        named.where(answered).select("loan_id", F.col("call_date").alias("manual_call_date"), "call_start_time", "shoot_id", "agency"),
        ["loan_id", "manual_call_date"], [F.col("call_start_time").desc(), F.col("shoot_id")],
    )
    credited = attribute_channel(touched, modes, "manual_call_date", "manual").where(F.col("payment_attribution") == "manual")
    prior = prior_status.select("loan_id", F.col("status_month").alias("payment_month"), "prior_status")
    collected = (
        credited.join(prior, ["loan_id", "payment_month"], "left")
        .where(F.coalesce(F.lower("prior_status"), F.lit("")) != "foreclosed")
        .join(last_call, ["loan_id", "manual_call_date"])
        .groupBy("agency", F.col("payment_month").alias("month")).agg(F.sum("charges_paid").alias("charges_collected"))
    )
    measures = {"loans_allocated": "bigint", "answered_days": "bigint", "promise_days": "bigint", "charges_collected": "decimal(28,2)"}
    every = _stacked([given, days, collected], ["agency", "month"], measures)
    return every.where(reduce(Column.__or__, (F.col(m) != 0 for m in measures))).select("agency", "month", *measures)


def daily_huddle(
    loans: DataFrame, payments: DataFrame, bot_calls: DataFrame, agency_calls: DataFrame,
    start: dt.date = DEFAULT.window_start, end: dt.date = DEFAULT.window_end, answer_seconds: int = DEFAULT.answer_seconds,
) -> DataFrame:
    """One line per partner and day: money in, month to date against the month before, loans reached and promises.

    ``loans`` is the current loan master, whose partner each loan counts for.
    Days on which nothing happened appear with zeros.  The month before is
    counted up to the same day number, or to its end when it is shorter.
    """
    first = (start.replace(day=1) - dt.timedelta(days=1)).replace(day=1)  # so that the first month has one before it
    partner = loans.select("loan_id", "partner_name")

    paid = payments.where(F.col("transaction_date").between(F.lit(first), F.lit(end)))
    paid = paid.groupBy("loan_id", F.col("transaction_date").alias("day")).agg(
        F.sum(_money("amount")).alias("collected"), F.sum(_charges()).alias("charges_collected")
    )
    bot = bot_calls.select("loan_id", F.col("call_date").alias("day"), (F.col("answered") == 1).alias("reached"), (F.lower("ptp_value") == "yes").alias("promised"))
    agency = agency_calls.select("loan_id", F.col("call_date").alias("day"), (F.col("talk_seconds") >= answer_seconds).alias("reached"), (F.col("ptp") == 1).alias("promised"))
    called = bot.unionByName(agency).where(F.col("day").between(F.lit(start), F.lit(end))).groupBy("loan_id", "day").agg(
        *(F.max(F.coalesce(c, F.lit(False)).cast("int")).alias(f"loans_{c}") for c in ("reached", "promised"))
    )

    measures = {"collected": "decimal(28,2)", "charges_collected": "decimal(28,2)", "loans_reached": "bigint", "loans_promised": "bigint"}
    calendar = partner.select("partner_name").distinct().select(
        "partner_name", F.explode(F.sequence(F.lit(first), F.lit(end))).alias("day")
    )
    every = _stacked([calendar, *(x.join(partner, "loan_id") for x in (paid, called))], ["partner_name", "day"], measures)
    # One row per partner and day of the report, whatever the number of loans.
    month = Window.partitionBy("partner_name", month_start("day")).orderBy("day")
    every = every.withColumn("collected_mtd", F.sum("collected").over(month).cast("decimal(28,2)"))
    before = every.select("partner_name", F.col("day").alias("_day"), F.col("collected_mtd").alias("collected_prev_mtd"))
    lines = every.where(F.col("day") >= F.lit(start)).withColumn("_day", F.add_months("day", -1))
    return lines.join(before, ["partner_name", "_day"], "left").select(
        "partner_name", "day", "collected", "charges_collected", "collected_mtd", "collected_prev_mtd", "loans_reached", "loans_promised"
    )


# --------------------------------------------------------------------------- plan and delinquency


def target_attainment(
    targets: DataFrame, days: DataFrame, loans: DataFrame, resolution: DataFrame, plan_buckets: DataFrame, plan_regions: DataFrame
) -> DataFrame:
    """Each day's resolution and roll-back against the plan's target for its region and bucket.

    ``targets`` are daily targets, each of which gives one row, also without
    loans.  ``days`` is the cleaned snapshot, ``loans`` the current loan master
    and ``resolution`` the paid status per loan and month.
    """
    buckets = lookup(plan_buckets, "snapshot_bucket", "plan_bucket", "bucket_rank")
    # The plan sheet's months bound what is read of the snapshot.
    period = targets.agg(F.min("target_date"), F.max("target_date")).first()
    rows = days.where(F.col("event_date").between(*map(F.lit, period))).select("loan_id", "event_date", "allocation_dpd_bracket", "current_dpd")
    region = _look_up(loans.select("loan_id", "applicant_state"), "applicant_state", lookup(plan_regions, "state", "region"), "inner", region="region")
    rows = _look_up(rows, "allocation_dpd_bracket", buckets, "inner", bucket="plan_bucket", opening="bucket_rank")
    rows = _look_up(rows, "current_dpd", buckets, "left", current="bucket_rank")
    paid = resolution.select("loan_id", F.col("due_month").alias("_month"), "first_payment_date")
    rows = rows.join(region.select("loan_id", "region"), "loan_id").withColumn("_month", month_start("event_date")).join(paid, ["loan_id", "_month"], "left")
    actual = rows.groupBy("region", "bucket", F.col("event_date").alias("target_date")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count(F.when(F.col("first_payment_date") <= F.col("event_date"), 1)).alias("resolved"),
        F.count(F.when(F.col("current") < F.col("opening"), 1)).alias("rolled_back"),
    )
    res, rb = (_ratio(F.col(c), F.col("loans")) for c in ("resolved", "rolled_back"))
    return targets.join(actual, ["region", "bucket", "target_date"], "left").select(
        "region", "bucket", "target_date", F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
        "res_pct", res.alias("res_actual"), _ratio(res, F.col("res_pct")).alias("res_attainment"),
        "rb_pct", rb.alias("rb_actual"), _ratio(rb, F.col("rb_pct")).alias("rb_attainment"),
    )


def vintage_delinquency(days: DataFrame, loans: DataFrame, plan_buckets: DataFrame) -> DataFrame:
    """How many loans sanctioned in one month are 30 or more days overdue, by months on book.

    ``days`` is the cleaned snapshot, of which each loan's last row of a month
    counts; ``loans`` is the current loan master.
    """
    rows = month_end_days(days).select("loan_id", "event_date", "current_dpd", _money("principal_outstanding_amount").alias("pos"))
    rows = rows.join(loans.select("loan_id", "loan_sanction_date"), "loan_id")
    rows = _look_up(rows, "current_dpd", lookup(plan_buckets, "snapshot_bucket", "bucket_rank"), "left", rank="bucket_rank")
    overdue = F.col("rank") >= OVERDUE_30_RANK
    every = rows.groupBy(
        month_start("loan_sanction_date").alias("vintage"), months_crossed("loan_sanction_date", "event_date").alias("months_on_book")
    ).agg(
        F.count(F.lit(1)).alias("loans"), F.count(F.when(overdue, 1)).alias("loans_30plus"),
        F.sum("pos").cast("decimal(28,2)").alias("pos"),
        F.sum(F.when(overdue, F.col("pos")).otherwise(0)).cast("decimal(28,2)").alias("pos_30plus"),
    )
    return every.withColumn("share_30plus", _ratio(F.col("loans_30plus"), F.col("loans")))


# --------------------------------------------------------------------------- collections


def _instalment_paid() -> Column:
    return _money("principal_portion_derived") + _money("interest_portion_derived")


def collection_efficiency(
    schedule: DataFrame, payments: DataFrame, loans: DataFrame, days: DataFrame, first_month: dt.date, last_month: dt.date
) -> DataFrame:
    """Instalments due and overdue against what was collected, per partner, month and opening bucket.

    An instalment is in arrears in every month that begins after its due month
    and before it is paid.  ``payments`` are merged payments, ``loans`` the
    current loan master and ``days`` the cleaned snapshot.
    """
    first, last = F.lit(first_month), F.lit(last_month)
    inst = schedule.select("loan_id", "installment_amount", month_start("due_date").alias("due"), month_start("payment_date").alias("paid"))
    due = inst.where(F.col("due").between(first, last)).groupBy("loan_id", F.col("due").alias("month")).agg(F.sum("installment_amount").alias("instalment_due"))
    since, until = F.greatest(first, F.add_months("due", 1)), F.least(last, F.coalesce("paid", last))
    late = inst.where(since <= until).select("loan_id", "installment_amount", F.explode(F.sequence(since, until, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    late = late.groupBy("loan_id", "month").agg(F.sum("installment_amount").alias("arrears"))
    got = payments.withColumn("month", month_start("transaction_date")).where(F.col("month").between(first, last))
    got = got.groupBy("loan_id", "month").agg(F.sum(_instalment_paid()).alias("collected"))

    amounts = dict.fromkeys(("instalment_due", "arrears", "collected"), "decimal(28,2)")
    each = _stacked([due, late, got], ["loan_id", "month"], amounts).where(reduce(Column.__or__, (F.col(a) != 0 for a in amounts)))
    opening = month_end_days(days.where(F.col("event_date").between(first, F.last_day(last)))).select(
        "loan_id", "month", B.label("allocation_dpd_bracket").alias("opening_bucket")
    )
    each = each.join(opening, ["loan_id", "month"], "left").join(loans.select("loan_id", "partner_name"), "loan_id", "left")
    every = each.groupBy("partner_name", "month", "opening_bucket").agg(
        F.count(F.lit(1)).alias("loans"), *(F.sum(a).cast(t).alias(a) for a, t in amounts.items())
    )
    return every.withColumn("efficiency", _ratio(F.col("collected"), F.col("instalment_due") + F.col("arrears")))


def bounce_recovery(presentations: DataFrame, payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Auto-debits presented and bounced per partner and due month, and how soon those borrowers paid after all.

    ``presentations`` hold one auto-debit per loan and due month, ``payments``
    are merged payments and ``loans`` the current loan master.
    """
    paid = payments.where(_instalment_paid() > 0).select("loan_id", F.col("transaction_date").alias("paid_on")).distinct()
    found = asof_forward(presentations, paid, "loan_id", "emi_due_date", "paid_on", F.date_add(F.col("emi_due_date"), 30))
    found = found.join(loans.select("loan_id", "partner_name"), "loan_id", "left")
    bounced = F.col("debit_status") == "REJECTED"
    after = F.datediff("paid_on", "emi_due_date")
    every = found.groupBy("partner_name", month_start("emi_due_date").alias("due_month")).agg(
        F.count(F.lit(1)).alias("presented"), F.count(F.when(bounced, 1)).alias("bounced"),
        *(F.count(F.when(bounced & (after <= n), 1)).alias(f"recovered_{n}d") for n in (7, 15, 30)),
    )
    return every.select(
        "partner_name", "due_month", "presented", "bounced", _ratio(F.col("bounced"), F.col("presented")).alias("bounce_rate"),
        "recovered_7d", "recovered_15d", "recovered_30d",
    )
