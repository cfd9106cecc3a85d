"""Daily call lists of borrowers with unpaid instalments and charges due.

The hard list targets own-book loans at 1-59 days past due whose instalment is
already due; the soft list targets own-product loans that were Current at the
start of the month and have slipped since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.config import DEFAULT
from dunlin.functions.dates import month_start
from dunlin.operators.relational import latest_per_key

# Current buckets that put a loan on the hard list (raw text, compared exactly).
HARD_BUCKETS = ("1 to 29", "30 to 59")
# Month-start buckets that put a loan on the soft list.
SOFT_ALLOCATION_BUCKETS = ("Current", "Current to X")


def current_instalments(schedule: DataFrame, as_of=DEFAULT.as_of) -> DataFrame:
    """Instalments due in ``as_of``'s month, with a paid flag and the loan's last payment date.

    The last payment date is taken over the loan's whole schedule: a partial
    aggregate per loan joined back to the month's rows, so only one row per
    loan crosses the shuffle instead of the full schedule.
    """
    last_paid = schedule.groupBy("loan_id").agg(F.max("payment_date").alias("last_payment_date"))
    start = F.trunc(F.lit(as_of), "month")
    rows = schedule.filter(
        (F.col("due_date") >= start) & (F.col("due_date") <= F.last_day(F.lit(as_of)))
    )
    return rows.join(last_paid, "loan_id", "left").select(
        "loan_id", "installment_no", "due_date", "installment_amount", "payment_date",
        "last_payment_date",
        F.when(F.col("payment_date").isNotNull(), 1).otherwise(0).alias("payment_flag"),
    )


def latest_day_on_or_before(days: DataFrame, as_of) -> DataFrame:
    """Each loan's latest snapshot row on or before ``as_of``."""
    return latest_per_key(
        days.filter(F.col("event_date") <= F.lit(as_of)), ["loan_id"], [F.col("event_date").desc()], tiebreak=False
    )


def recovery_by_flag(paid: F.Column, charges_due: F.Column, threshold: int = DEFAULT.balance_threshold) -> F.Column:
    """Recovery type from a paid flag and charges due; NULL when neither rule applies."""
    return (
        F.when((paid == 1) & (charges_due > threshold), "PARTIAL_RECOVERY")
        .when((paid == 1) & (charges_due < threshold), "FULL_RECOVERY")
        .when((paid == 0) & (charges_due > threshold), "NOT_RECOVERED")
    )


def call_list(
    instalments: DataFrame,
    loans: DataFrame,
    days: DataFrame,
    month_ledger: DataFrame,
    rule: str,
    as_of=DEFAULT.as_of,
    own_partner: str = DEFAULT.own_partner,
    threshold: int = DEFAULT.balance_threshold,
) -> DataFrame:
    """Apply the soft or hard rule to this month's instalments.

    ``loans`` is the versioned master (status and partner are filtered before
    the latest version is chosen), ``days`` the cleaned snapshot and
    ``month_ledger`` the reconciled ledger (``loan_id, ledger_month, charges_due``).
    """
    month = F.trunc(F.lit(as_of), "month")
    inst = instalments.filter(
        (F.col("payment_flag") == 0)
        & (F.col("last_payment_date").isNull() | (F.col("last_payment_date") < month))
    )
    if rule == "hard":
        inst = inst.filter(F.col("due_date") <= F.lit(as_of))
        owner = F.col("partner_name") == own_partner
    elif rule == "soft":
        owner = F.col("product_type") == own_partner
    else:
        raise ValueError(f"unknown call-list rule {rule!r}")
    loan = latest_per_key(
        loans.filter((F.col("loan_status") == "Active") & owner), ["loan_id"], [F.col("updated_at").desc()]
    ).select("loan_id", "applicant_name", "applicant_contact_number", "partner_name")
    day = latest_day_on_or_before(days, as_of).select("loan_id", "allocation_dpd_bracket", "current_dpd")
    if rule == "hard":
        day = day.filter(F.col("current_dpd").isin(*HARD_BUCKETS))
    else:
        day = day.filter(
            F.col("allocation_dpd_bracket").isin(*SOFT_ALLOCATION_BUCKETS) & (F.col("current_dpd") != "Current")
        )
    ledger = month_ledger.filter(F.col("ledger_month") == month).select("loan_id", "charges_due")
    out = (
        inst.join(loan, "loan_id", "inner")
        .join(day, "loan_id", "inner")
        .join(ledger, "loan_id", "left")
        .filter(F.col("charges_due") > threshold)
        .withColumn("recovery_type", recovery_by_flag(F.col("payment_flag"), F.col("charges_due"), threshold))
    )
    head = ["loan_id", "installment_no", "due_date", "installment_amount", "applicant_name", "applicant_contact_number"]
    mid = ["partner_name", "current_dpd"] if rule == "hard" else ["allocation_dpd_bracket", "current_dpd"]
    return out.select(*head, *mid, "charges_due", "recovery_type")


def after_receipts(calls: DataFrame, payments: DataFrame, as_of=DEFAULT.as_of) -> DataFrame:
    """What each borrower on a call list still owes after the payments since ``as_of``.

    ``calls`` has a row per instalment and repeats the loan's charges due;
    ``payments`` is merged.  Loans stay listed once they have paid, with ``to_call`` false.
    """
    listed = calls.groupBy("loan_id").agg(
        (F.coalesce(F.sum("installment_amount"), F.lit(0)) + F.coalesce(F.max("charges_due"), F.lit(0)))
        .cast("decimal(28,2)").alias("list_due")
    )
    paid = payments.filter(F.col("transaction_date") >= F.lit(as_of)).groupBy("loan_id").agg(
        F.sum("amount").alias("paid_since"), F.max("transaction_date").alias("last_paid")
    )
    paid_since = F.coalesce("paid_since", F.lit(0)).cast("decimal(28,2)")
    still_due = F.greatest(F.col("list_due") - F.col("paid_since"), F.lit(0)).cast("decimal(28,2)")
    return (
        listed.join(paid, "loan_id", "left")
        .withColumn("paid_since", paid_since)
        .withColumn("still_due", still_due)
        .select("loan_id", "list_due", "paid_since", "last_paid", "still_due", (F.col("still_due") > 0).alias("to_call"))
    )


def monthly_resolution(schedule: DataFrame) -> DataFrame:
    """Per loan and due month: first due date, first payment date and paid/unpaid."""
    return (
        schedule.groupBy("loan_id", month_start("due_date").alias("due_month"))
        .agg(F.min("due_date").alias("first_due_date"), F.min("payment_date").alias("first_payment_date"))
        .withColumn("resolution", F.when(F.col("first_payment_date").isNotNull(), "paid").otherwise("unpaid"))
    )
