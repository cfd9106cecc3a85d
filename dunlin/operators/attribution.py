"""Crediting charge payments to the bot or to agency calling.

A loan-month's first charge payment is credited to a channel when an answered
call day of that channel falls in its lookback window, unless the payment was a
bank auto-debit.  When both channels qualify they are arbitrated by promise to
pay, recency and talk time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.config import DEFAULT
from dunlin.functions.dates import month_start
from dunlin.operators.payments import AUTO_DEBIT_MODES
from dunlin.operators.relational import asof_backward, asof_forward

NO_ONE = "No one"

PAYMENT_COLUMNS = ["loan_id", "payment_month", "payment_date", "charges_paid", "emi_paid"]


def _lookback(day: str, days: int, same_month_or: bool) -> F.Column:
    p = F.col(day)
    back = F.date_sub(p, days)
    start = month_start(p)
    return F.least(back, start) if same_month_or else F.greatest(back, start)


def _answered_days() -> F.Column:
    """Answered call days that can take credit.  A day without a month cannot
    match a payment; stating it here keeps this branch's plan identical to the
    monthly metrics computed from the same call days, so Spark reuses one parse
    of the call log for both."""
    return (F.col("answered_flag") == 1) & month_start("call_date").isNotNull()


def last_touch_ai(payments: DataFrame, call_days: DataFrame, lookback_days: int = DEFAULT.lookback_days) -> DataFrame:
    """Latest answered bot call day ``c`` with ``least(p - 7, month start) <= c <= p``.

    The bot may claim a payment from a call within the lookback days or earlier
    in the same month.  Payments without a qualifying day are kept.
    """
    facts = call_days.filter(_answered_days()).select(
        "loan_id", F.col("call_date").alias("ai_call_date"), F.col("ptp_flag").alias("ptp"),
        F.col("rpc_flag").alias("rpc"), F.col("total_duration").alias("dur"),
    )
    t = asof_backward(
        payments.select(*PAYMENT_COLUMNS), facts, "loan_id", "payment_date", "ai_call_date",
        ["ptp", "rpc", "dur"], _lookback("payment_date", lookback_days, True),
    )
    return t.select(
        *PAYMENT_COLUMNS, "ai_call_date",
        F.col("ptp").alias("ai_ptp_flag"), F.col("rpc").alias("ai_rpc_flag"),
        F.col("dur").alias("ai_total_duration"),
        F.datediff("payment_date", "ai_call_date").alias("days_to_ai_call"),
    )


def last_touch_manual(payments: DataFrame, call_days: DataFrame, lookback_days: int = DEFAULT.lookback_days) -> DataFrame:
    """Latest answered agency call day ``c`` with ``greatest(p - 7, month start) <= c <= p``.

    An agency call must be within the lookback days and in the payment's month.
    """
    facts = call_days.filter(_answered_days()).select(
        "loan_id", F.col("call_date").alias("manual_call_date"), F.col("ptp_flag").alias("ptp"),
        F.col("rpc_flag").alias("rpc"), F.col("total_talk_seconds").alias("talk"),
    )
    t = asof_backward(
        payments.select(*PAYMENT_COLUMNS), facts, "loan_id", "payment_date", "manual_call_date",
        ["ptp", "rpc", "talk"], _lookback("payment_date", lookback_days, False),
    )
    return t.select(
        *PAYMENT_COLUMNS, "manual_call_date",
        F.col("ptp").alias("manual_ptp_flag"), F.col("rpc").alias("manual_rpc_flag"),
        F.col("talk").alias("manual_talk_seconds"),
        F.datediff("payment_date", "manual_call_date").alias("days_to_manual_call"),
    )


def _with_mode(touched: DataFrame, modes: DataFrame) -> DataFrame:
    m = modes.select("loan_id", F.col("transaction_date").alias("payment_date"), "mode_of_payment")
    return touched.join(m, ["loan_id", "payment_date"], "left")


def _blocked(charges: F.Column, mode: F.Column) -> F.Column:
    return (charges == 0) | F.lower(mode).isin(*AUTO_DEBIT_MODES)


def attribute_channel(touched: DataFrame, modes: DataFrame, call_date: str, label: str) -> DataFrame:
    """Credit ``label`` unless charges are 0, no call qualified, or the mode is an auto-debit.

    A NULL mode does not block credit.
    """
    t = _with_mode(touched, modes)
    blocked = F.coalesce(_blocked(F.col("charges_paid"), F.col("mode_of_payment")), F.lit(False))
    return t.withColumn(
        "payment_attribution",
        F.when(blocked | F.col(call_date).isNull(), F.lit(NO_ONE)).otherwise(F.lit(label)),
    )


def arbitrate_channels(ai: DataFrame, manual: DataFrame, modes: DataFrame) -> DataFrame:
    """Choose between bot and agency credit per payment.

    With one qualifying channel that channel wins; with both, the only one with
    a promise to pay, else the more recent call, else the longer talk time,
    else no one.  Auto-debits and payments without charges go to no one.
    """
    m = manual.select(
        "loan_id", "payment_month", "manual_call_date", "manual_ptp_flag", "manual_rpc_flag",
        "manual_talk_seconds", "days_to_manual_call",
    )
    t = _with_mode(ai.join(m, ["loan_id", "payment_month"], "left"), modes)
    has_ai = F.col("ai_call_date").isNotNull()
    has_m = F.col("manual_call_date").isNotNull()
    ai_ptp = F.coalesce(F.col("ai_ptp_flag"), F.lit(0)) == 1
    m_ptp = F.coalesce(F.col("manual_ptp_flag"), F.lit(0)) == 1
    ai_talk = F.coalesce(F.col("ai_total_duration"), F.lit(0))
    m_talk = F.coalesce(F.col("manual_talk_seconds"), F.lit(0))
    both = (
        F.when(ai_ptp & ~m_ptp, "ai")
        .when(m_ptp & ~ai_ptp, "manual")
        .when(F.col("ai_call_date") > F.col("manual_call_date"), "ai")
        .when(F.col("manual_call_date") > F.col("ai_call_date"), "manual")
        .when(ai_talk > m_talk, "ai")
        .when(m_talk > ai_talk, "manual")
        .otherwise(NO_ONE)
    )
    blocked = F.coalesce(_blocked(F.col("charges_paid"), F.col("mode_of_payment")), F.lit(False))
    choice = (
        F.when(blocked, NO_ONE)
        .when(has_ai & has_m, both)
        .when(has_ai, "ai")
        .when(has_m, "manual")
        .otherwise(NO_ONE)
    )
    return t.withColumn("payment_attribution", choice)


def finalize_attribution(rows: DataFrame) -> DataFrame:
    """Paid flag, no-one override for unpaid or previously foreclosed loans, loan bucket.

    ``rows`` carry ``payment_date`` (NULL when unpaid), ``payment_attribution``,
    ``prior_status`` and ``prior_bucket``.  The loan bucket is Tenure Closed for
    a tenure-closed prior status, Current when the prior bucket was Current,
    else other.
    """
    paid = F.when(F.col("payment_date").isNotNull(), "Paid").otherwise("Not paid")
    status = F.lower("prior_status")
    return (
        rows.withColumn("paid_flag", paid)
        .withColumn(
            "payment_attribution",
            F.when((F.col("paid_flag") == "Not paid") | (F.coalesce(status, F.lit("")) == "foreclosed"), F.lit(NO_ONE))
            .otherwise(F.coalesce(F.col("payment_attribution"), F.lit(NO_ONE))),
        )
        .withColumn(
            "loan_bucket",
            F.when(status == "tenure closed", "Tenure Closed")
            .when(F.lower(F.trim("prior_bucket")) == "current", "Current")
            .otherwise("other"),
        )
    )


def monthly_totals(rows: DataFrame, month: str = "call_month") -> DataFrame:
    """Per month: charges paid and distinct loans for the bot, for no one and overall."""
    attr = F.col("payment_attribution")
    charges = F.coalesce(F.col("charges_paid"), F.lit(0))
    return rows.groupBy(month).agg(
        F.sum(F.when(attr == "ai", charges).otherwise(0)).cast("decimal(28,2)").alias("ai_charges_paid"),
        F.sum(F.when(attr == NO_ONE, charges).otherwise(0)).cast("decimal(28,2)").alias("no_one_charges_paid"),
        F.sum(charges).cast("decimal(28,2)").alias("total_charges_paid"),
        F.countDistinct(F.when(attr == "ai", F.col("loan_id"))).alias("ai_loans"),
        F.countDistinct(F.when(attr == NO_ONE, F.col("loan_id"))).alias("no_one_loans"),
        F.countDistinct("loan_id").alias("total_loans"),
    )


def attribution_summary(rows: DataFrame, month: str = "call_month") -> DataFrame:
    """Every row with its month's totals.

    The totals have one row per calendar month, a size fixed by the calendar, so
    they are broadcast back onto every row.
    """
    return rows.join(F.broadcast(monthly_totals(rows, month)), month, "left")


def recovery_type(emi_paid: F.Column, charges_paid: F.Column, instalment_due: F.Column, charges_due: F.Column) -> F.Column:
    """Full, partial or no recovery, comparing what was paid with what was due."""
    received = emi_paid + charges_paid
    return (
        F.when(received == 0, "NOT_RECOVERED")
        .when((emi_paid >= instalment_due) & (charges_paid >= charges_due), "FULL_RECOVERY")
        .when((emi_paid >= instalment_due) | (charges_paid == 0), "PARTIAL_RECOVERY")
        .otherwise("NOT_RECOVERED")
    )


def recovery_by_amount(ledger: DataFrame, schedule: DataFrame, first_payments: DataFrame) -> DataFrame:
    """Recovery type per loan-month of the reconciled ledger.

    Instalment due is the month's scheduled amount (0 if none); charges due come
    from the ledger; EMI and charges paid from the month's first charge payment
    (0 if none).
    """
    inst = schedule.groupBy("loan_id", month_start("due_date").alias("ledger_month")).agg(
        F.sum("installment_amount").alias("instalment_due")
    )
    pay = first_payments.select("loan_id", F.col("payment_month").alias("ledger_month"), "emi_paid", "charges_paid")
    j = ledger.select("loan_id", "ledger_month", "charges_due").join(inst, ["loan_id", "ledger_month"], "left").join(
        pay, ["loan_id", "ledger_month"], "left"
    )
    inst_due = F.coalesce("instalment_due", F.lit(0))
    due = F.coalesce("charges_due", F.lit(0))
    emi = F.coalesce("emi_paid", F.lit(0))
    chg = F.coalesce("charges_paid", F.lit(0))
    return j.select(
        "loan_id", "ledger_month",
        (inst_due + due).cast("decimal(18,2)").alias("total_due"),
        (emi + chg).cast("decimal(18,2)").alias("total_received"),
        recovery_type(emi, chg, inst_due, due).alias("recovery_type"),
    )


def promise_kept(
    ai_days: DataFrame, manual_days: DataFrame, payments: DataFrame, window_days: int = DEFAULT.lookback_days
) -> DataFrame:
    """Whether each promise to pay was kept: a payment within ``window_days`` of the promise day.

    Promise days are bot and agency call days with a promise to pay; payment
    days are days with a positive payment in either feed.  The first payment day
    on or after the promise is found with one sort per loan.
    """
    promises = ai_days.filter(F.col("ptp_flag") == 1).select(
        F.lit("ai").alias("channel"), "loan_id", F.col("call_date").alias("promise_date")
    ).unionByName(
        manual_days.filter(F.col("ptp_flag") == 1).select(
            F.lit("manual").alias("channel"), "loan_id", F.col("call_date").alias("promise_date")
        )
    )
    paid = payments.filter(F.col("amount") > 0).select("loan_id", F.col("transaction_date").alias("payment_date")).distinct()
    t = asof_forward(
        promises, paid, "loan_id", "promise_date", "payment_date", F.date_add(F.col("promise_date"), window_days)
    )
    return t.select(
        "channel", "loan_id", "promise_date", month_start("promise_date").alias("promise_month"), "payment_date",
        F.datediff("payment_date", "promise_date").alias("days_to_payment"),
        F.when(F.col("payment_date").isNotNull(), 1).otherwise(0).alias("kept"),
    )


def promise_kept_rate(kept: DataFrame) -> DataFrame:
    """Promises, promises kept and the kept share per channel and month."""
    return kept.groupBy("channel", "promise_month").agg(
        F.count(F.lit(1)).alias("promises"), F.sum("kept").cast("bigint").alias("kept"),
    ).withColumn("kept_rate", F.col("kept") / F.col("promises"))
