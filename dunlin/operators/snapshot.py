"""Daily collections snapshot and the loan master.

The snapshot arrives dirty: repeated rows, restatements under a later
``loaded_at`` and late loads.  :func:`clean_loan_days` gives one current row per
loan and day; every other operator here reads that cleaned view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from dunlin.config import DEFAULT
from dunlin.functions import buckets as B
from dunlin.functions.dates import months_crossed, month_start
from dunlin.operators.relational import latest_per_key, per_loan
from dunlin.sources.schemas import LOAN_COLUMNS, LOAN_DAY_COLUMNS

# Loan statuses that close a loan without charges being pursued.
SETTLED_STATUSES = ("Early Settlement", "Settlement", "Cancelled")


def loan_day_checks(df: DataFrame) -> DataFrame:
    """Adds ``_reason``: why a snapshot row is rejected, or NULL for a good row."""
    return df.withColumn(
        "_reason",
        F.when(F.col("loan_id").isNull() | (F.col("loan_id").rlike(r"^\s*$")), F.lit("empty loan_id"))
        .when(F.col("loaded_at") < F.col("event_date").cast("timestamp_ntz"), F.lit("loaded before its event date")),
    )


def current_loan_days(good: DataFrame, by_day: bool = False) -> DataFrame:
    """One row per loan-day: the latest load, then the smallest remaining values.

    ``by_day`` deals the rows out in ranges of days and loans instead of by a hash, so
    that a table partitioned by day can be written from them as they are.
    """
    latest = [F.col("loaded_at").desc()]
    if by_day:
        kept = latest_per_key(good.repartitionByRange("event_date", "loan_id"), ["event_date", "loan_id"], latest)
    else:
        kept = latest_per_key(good, ["loan_id", "event_date"], latest, few_rows=True)
    return kept.select(*LOAN_DAY_COLUMNS)


def clean_loan_days(loan_days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated snapshot: (one current row per loan-day, quarantined rows with a reason)."""
    checked = loan_day_checks(loan_days.select(*LOAN_DAY_COLUMNS))
    good = current_loan_days(checked.filter(F.col("_reason").isNull()).drop("_reason"))
    bad = checked.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def current_loans(loans: DataFrame) -> DataFrame:
    """Current state of the versioned loan master: the latest ``updated_at`` per loan."""
    return latest_per_key(loans.select(*LOAN_COLUMNS), ["loan_id"], [F.col("updated_at").desc()], few_rows=True)


def carry_month_start(
    days: DataFrame, start=DEFAULT.window_start, end=DEFAULT.window_end
) -> DataFrame:
    """Bucket per loan-day; on the 1st of a month, the bucket of the loan's previous row.

    Month-start rows are restated by the source, so the previous row's bucket is
    the one to report.  The window is applied first, so the first day of the
    window has no previous row.
    """
    d = days.filter(F.col("event_date").between(F.lit(start), F.lit(end)))
    return d.select("loan_id", "event_date", carried_bucket().alias("bucket"))


def carried_bucket() -> F.Column:
    """``current_dpd``, except on the 1st of a month: the loan's previous row's value.

    A window per loan ordered by ``event_date``; the first row of the input has
    no previous row.
    """
    prev = F.lag("current_dpd").over(Window.partitionBy("loan_id").orderBy("event_date"))
    return F.when(F.dayofmonth("event_date") == 1, prev).otherwise(F.col("current_dpd"))


def bucket_labels(loan_days: DataFrame) -> DataFrame:
    """Every raw bucket value seen in the snapshot with its scenario, label, group and rank."""
    vals = (
        loan_days.select(F.explode(F.array("current_dpd", "allocation_dpd_bracket")).alias("raw_bucket"))
        .filter(F.col("raw_bucket").isNotNull())
        .distinct()
    )
    return vals.select(
        "raw_bucket",
        B.scenario("raw_bucket").alias("scenario"),
        B.label("raw_bucket").alias("label"),
        B.group("raw_bucket").alias("bucket_group"),
        B.rank("raw_bucket").alias("bucket_rank"),
    )


def bucket_distribution_daily(days: DataFrame) -> DataFrame:
    """Loans and outstanding balances per day, partner and bucket group."""
    return days.groupBy(
        "event_date", "partner_name", B.group("current_dpd").alias("bucket_group")
    ).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("principal_outstanding_amount").alias("pos"),
        F.sum("total_outstanding_amount").alias("tos"),
    )


def month_end_days(days: DataFrame) -> DataFrame:
    """Each loan's last snapshot row of every calendar month."""
    d = days.withColumn("month", month_start("event_date"))
    return latest_per_key(d, ["loan_id", "month"], [F.col("event_date").desc()], tiebreak=False)


def movement(opening_rank: F.Column, closing_rank: F.Column) -> F.Column:
    """Direction between two ranks; a loan that stays written off still rolls forward."""
    worst = B.LABEL_RANK["Writeoff-365"]
    return (
        F.when(closing_rank < opening_rank, "Roll-back")
        .when((closing_rank > opening_rank) | ((closing_rank == worst) & (opening_rank == worst)), "Roll-forward")
        .when(closing_rank == opening_rank, "Stable")
    )


def roll_rate_matrix(days: DataFrame) -> DataFrame:
    """Loans per partner and month by opening and closing bucket label, with the movement."""
    m = month_end_days(days).select(
        "loan_id", "partner_name", "month",
        B.label("allocation_dpd_bracket").alias("opening_bucket"),
        B.label("current_dpd").alias("closing_bucket"),
    )
    m = m.withColumn(
        "movement", movement(B.label_rank("opening_bucket"), B.label_rank("closing_bucket"))
    )
    return m.groupBy("partner_name", "month", "opening_bucket", "closing_bucket", "movement").agg(
        F.count(F.lit(1)).alias("loans")
    ).select("partner_name", "month", "opening_bucket", "closing_bucket", "movement", "loans")


def prior_month_status(days: DataFrame) -> DataFrame:
    """Status and bucket at the end of the previous month, for every loan-month."""
    m = month_end_days(days)
    return m.select(
        "loan_id",
        F.add_months("month", 1).alias("status_month"),
        F.col("loan_status").alias("prior_status"),
        F.col("current_dpd").alias("prior_bucket"),
    )


def lock_month_snapshot(
    days: DataFrame,
    loans: DataFrame,
    charges_due: DataFrame,
    lock_day: int = DEFAULT.lock_day,
    scope: str = "month",
    daily: DataFrame | None = None,
) -> DataFrame:
    """Freeze status, balances and charges due as of the lock day of each month.

    ``days`` is the (cleaned) snapshot, ``loans`` the current loan master and
    ``charges_due`` per-day charges (``loan_id, event_date,
    total_charges_due_till_date``).  Each daily row gets the locked values of
    its own month (``scope='month'``); ``scope='loan'`` spreads every locked
    month over every day of the loan, as some legacy reports do.  Adds
    ``months_since_closure``: months past maturity, 0 when not matured or unknown.
    ``daily`` are the rows that receive the locked values (default ``days``),
    for callers that add columns to the daily rows without recomputing them.
    """
    locked = (
        days.filter(F.dayofmonth("event_date") == lock_day)
        .join(per_loan(charges_due.select("loan_id", "event_date", "total_charges_due_till_date")), ["loan_id", "event_date"], "left")
        .join(per_loan(loans.select("loan_id", "maturity_date")), "loan_id", "left")
        .select(
            "loan_id",
            month_start("event_date").alias("lock_month"),
            F.col("loan_status").alias("locked_status"),
            F.col("principal_outstanding_amount").alias("locked_pos"),
            F.col("total_outstanding_amount").alias("locked_tos"),
            F.col("repo_status").alias("locked_repo_status"),
            F.col("liquidation_status").alias("locked_liquidation_status"),
            F.coalesce("total_charges_due_till_date", F.lit(0)).cast("decimal(18,2)").alias("locked_charges_due"),
            F.when(
                F.col("maturity_date").isNotNull() & (F.col("maturity_date") < F.col("event_date")),
                months_crossed("maturity_date", "event_date"),
            ).otherwise(0).alias("months_since_closure"),
        )
    )
    d = (days if daily is None else daily).withColumn("lock_month", month_start("event_date"))
    if scope == "month":
        return d.join(per_loan(locked), ["loan_id", "lock_month"], "left")
    if scope == "loan":
        return d.drop("lock_month").join(per_loan(locked), "loan_id", "left")
    raise ValueError(f"unknown lock scope {scope!r}")


def classify_loan_status(df: DataFrame, bucket: str = "bucket", threshold: int = DEFAULT.balance_threshold) -> DataFrame:
    """Six-way derived status from the locked snapshot and that day's bucket.

    First true wins: Active, Write-off 365+, Repossessed, Liquidated,
    Tenure Closed - Charges Pending, else Not Eligible; NULL without a locked
    snapshot (which always has its charges due, 0 if none).  NULL repossession and liquidation flags count as ``N``.
    """
    repo = F.coalesce("locked_repo_status", F.lit("N"))
    liq = F.coalesce("locked_liquidation_status", F.lit("N"))
    pos, tos = F.col("locked_pos"), F.col("locked_tos")
    b = F.col(bucket)
    status = (
        F.when(F.col("locked_charges_due").isNull(), F.lit(None).cast("string"))
        .when(
            (repo == "N") & (liq == "N") & (b != B.WRITE_OFF) & (F.col("locked_status") == "Active")
            & (F.col("months_since_closure") == 0),
            "Active",
        )
        .when((pos > threshold) & (tos > threshold) & (repo == "N") & (liq == "N") & (b == B.WRITE_OFF), "Write-off 365+")
        .when(((pos > threshold) | (tos > threshold)) & (repo == "Y") & (liq == "N"), "Repossessed")
        .when(((pos > threshold) | (tos > threshold)) & (liq == "Y"), "Liquidated")
        .when(
            (pos <= threshold) & (tos > threshold) & (F.col("months_since_closure") > 0)
            & (F.col("locked_charges_due") > threshold) & ~F.col("locked_status").isin(*SETTLED_STATUSES),
            "Tenure Closed - Charges Pending",
        )
        .otherwise("Not Eligible")
    )
    return df.withColumn("derived_status", status)
