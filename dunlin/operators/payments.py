"""Payment feeds: merged payments, one mode per loan-day, first charge payment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.dates import month_start
from dunlin.operators.relational import latest_per_key

# Feed preference when one transaction appears in both payment feeds.
FEED_PREFERENCE = ("payment_data", "payment_data_v2")

# Modes that are bank auto-debits, compared lower-case; they never earn a channel credit.
AUTO_DEBIT_MODES = ("nach", "online-nach")

# Mode spellings that the master table reports as NACH.
NACH_ALIASES = ("PRESENT", "PRESENT-PRESENT")


def preferred_payments(payments: DataFrame) -> DataFrame:
    """The row that counts of each transaction id, with all its columns; ``payment_data`` beats ``payment_data_v2``."""
    pref = F.when(F.col("source_feed") == FEED_PREFERENCE[0], 0).when(
        F.col("source_feed") == FEED_PREFERENCE[1], 1
    ).otherwise(2)
    return latest_per_key(payments.withColumn("_pref", pref), ["transaction_id"], [F.col("_pref")], few_rows=True).drop("_pref")


def merge_payments(payments: DataFrame) -> DataFrame:
    """One row per transaction id, whichever feeds it came from."""
    return preferred_payments(payments).select(
        "transaction_id", "loan_id", "transaction_date", "mode_of_payment",
        "fee_charges_portion_derived", "penalty_charges_portion_derived",
        "principal_portion_derived", "interest_portion_derived", "amount",
    )


def payment_modes(payments: DataFrame) -> DataFrame:
    """One payment mode per loan and day: the smallest non-null mode, as stored."""
    return payments.groupBy("loan_id", "transaction_date").agg(
        F.min("mode_of_payment").alias("mode_of_payment")
    )


def _money(c) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0))


def first_charge_payment(payments: DataFrame) -> DataFrame:
    """Each loan's first payment of a month that paid charges.

    charges = fee + penalty portion, EMI = principal + interest portion, NULL as
    0.  A loan-month that paid only instalments has no row.
    """
    p = payments.select(
        "loan_id",
        "transaction_date",
        (_money("fee_charges_portion_derived") + _money("penalty_charges_portion_derived"))
        .cast("decimal(18,2)").alias("charges_paid"),
        (_money("principal_portion_derived") + _money("interest_portion_derived"))
        .cast("decimal(18,2)").alias("emi_paid"),
    ).filter(F.col("charges_paid") > 0)
    p = p.withColumn("payment_month", month_start("transaction_date"))
    first = latest_per_key(
        p, ["loan_id", "payment_month"],
        [F.col("transaction_date").asc(), F.col("charges_paid").asc(), F.col("emi_paid").asc()],
        tiebreak=False,
    )
    return first.select(
        "loan_id", "payment_month", F.col("transaction_date").alias("payment_date"),
        "charges_paid", "emi_paid",
    )


def normalized_mode(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(*NACH_ALIASES), F.lit("NACH")).otherwise(col)
