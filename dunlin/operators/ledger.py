"""Cumulative charge ledger: month-end positions and per-day charge lines.

Ledger values are cumulative (till date) or month-to-date, so a position is
always read from one row and never summed over days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.dates import month_start
from dunlin.operators.relational import latest_per_key
from dunlin.sources.schemas import CHARGE_TYPES

# Preferred feed when both ledger feeds carry the same loan-day.
PREFERRED_FEED = "split_a"

# Charge types summed into the miscellaneous line of the daily charges.
MINOR_CHARGE_TYPES = ("fuel",)
MAJOR_CHARGE_TYPES = tuple(t for t in CHARGE_TYPES if t not in MINOR_CHARGE_TYPES)


def _z(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0))


def _total(cols) -> F.Column:
    return reduce(lambda a, b: a + b, cols)


def _feed_order() -> F.Column:
    return F.when(F.col("source_feed") == PREFERRED_FEED, 0).otherwise(1)


def month_end_rows(ledger: DataFrame) -> DataFrame:
    """Last ledger row of each loan-month; on a day in both feeds the preferred feed."""
    ledger = ledger.withColumn("ledger_month", month_start("event_date"))
    return latest_per_key(
        ledger, ["loan_id", "ledger_month"],
        [F.col("event_date").desc(), _feed_order()],
    )


def month_end_balance(ledger: DataFrame) -> DataFrame:
    """Each loan's last cumulative ledger row of every month, with its till-date totals."""
    return month_end_rows(ledger).select(
        "loan_id", "ledger_month", "event_date", "source_feed",
        "total_charges_till_date", "total_charges_received_till_date",
    )


def charges_due_expr() -> F.Column:
    """Sum over the charge types of accrued - received - waived, NULL as 0 (may be negative)."""
    return _total(
        [_z(f"{t}_till_date") - _z(f"{t}_received_till_date") - _z(f"{t}_waiver_till_date") for t in CHARGE_TYPES]
    ).cast("decimal(18,2)")


def charges_collected_expr() -> F.Column:
    return _total([_z(f"{t}_received_monthly") for t in CHARGE_TYPES]).cast("decimal(18,2)")


def reconcile_ledger(ledger: DataFrame) -> DataFrame:
    """Month-end charges due and charges collected this month, per loan-month."""
    return month_end_rows(ledger).select(
        "loan_id", "ledger_month", F.col("event_date").alias("ledger_date"), "source_feed",
        charges_due_expr().alias("charges_due"), charges_collected_expr().alias("charges_collected"),
    )


def daily_charges(ledger: DataFrame) -> DataFrame:
    """Per loan-day charge totals and line items, zero-filled.

    One row per loan-day (preferred feed first).  Totals: accrued, received,
    waived, due and collected this month.  Line items: collected this month per
    major charge type, with the minor types summed as ``misc``.
    """
    day = latest_per_key(ledger, ["loan_id", "event_date"], [_feed_order()], few_rows=True)
    items = [_z(f"{t}_received_monthly").cast("decimal(18,2)").alias(f"{t}_received_monthly") for t in MAJOR_CHARGE_TYPES]
    return day.select(
        "loan_id",
        "event_date",
        "source_feed",
        _z("total_charges_till_date").cast("decimal(18,2)").alias("total_charges_till_date"),
        _z("total_charges_received_till_date").cast("decimal(18,2)").alias("total_charges_received_till_date"),
        _total([_z(f"{t}_waiver_till_date") for t in CHARGE_TYPES]).cast("decimal(18,2)").alias("total_charges_waiver_till_date"),
        charges_due_expr().alias("total_charges_due_till_date"),
        charges_collected_expr().alias("total_charges_received_monthly"),
        *items,
        _total([_z(f"{t}_received_monthly") for t in MINOR_CHARGE_TYPES]).cast("decimal(18,2)").alias("misc_received_monthly"),
    )
