"""How likely each loan is to miss the instalment of a coming month, learnt from the months before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions import buckets as B
from dunlin.functions.dates import month_start
from dunlin.operators.snapshot import clean_loan_days, prior_month_status

# Months before the reported one that rates are learnt from.
HISTORY_MONTHS = 3
# Open instalments beyond this many tell no more.
MOST_OPEN = 3
# A group of loans needs about this many loan-months before its own rate outweighs that of the wider group.
STEADY_AFTER = 20
# A bucket that is missing or unknown.
NO_STANDING = -1


def instalment_months(schedule: DataFrame, month, history_months: int = HISTORY_MONTHS) -> DataFrame:
    """Per loan and month with an instalment due, up to ``month``: whether one was missed, and how many older ones were open.

    ``missed`` means not paid by the last day of its month, ``open`` not paid when
    the month began.  Each instalment is repeated only for the months in which it
    was due or open, at most ``history_months + 1``, so one aggregate serves all months.
    A payment in ``month`` or later counts as none.
    """
    month = F.lit(month).cast("date")
    due, paid = month_start("due_date"), month_start("payment_date")
    first = F.greatest(due, F.add_months(month, -history_months))
    last = F.least(month, F.greatest(due, F.coalesce(paid, month)))
    months = F.when(first <= last, F.sequence(first, F.greatest(first, last), F.expr("INTERVAL 1 MONTH")))
    rows = schedule.filter((F.col("due_date") <= F.last_day(month)) & F.col("loan_id").isNotNull()).select(
        "loan_id", due.alias("_due"), F.explode(months).alias("month"),
        (F.col("payment_date").isNull() | (F.col("payment_date") > F.last_day("due_date"))).alias("_late"),
    )
    is_due = F.col("_due") == F.col("month")
    return (
        rows.groupBy("loan_id", "month")
        .agg(F.count_if(is_due).alias("_n"), F.bool_or(is_due & F.col("_late")).alias("missed"), F.count_if(~is_due).alias("open"))
        .filter("_n > 0").drop("_n")
    )


def instalment_risk(schedule: DataFrame, loan_days: DataFrame, month, history_months: int = HISTORY_MONTHS) -> DataFrame:
    """``loan_id, risk`` for every loan with an instalment due in ``month``.

    Risk is the share of like loans that missed an instalment in the months
    before: same bucket at the end of the previous month, same number of open
    instalments.  A small group's share is drawn towards that of its bucket, and
    a bucket's towards that of all loans; without any history it is one half.
    ``loan_days`` is the snapshot as landed; rows of ``month`` or later, or
    loaded then, are not read, so later facts change no risk.
    """
    start = F.lit(month).cast("date")
    known, _ = clean_loan_days(loan_days.filter((F.col("event_date") < start) & (F.col("loaded_at") < start.cast("timestamp_ntz"))))
    standing = prior_month_status(known).select(
        "loan_id", F.col("status_month").alias("month"), B.label_rank(B.label(B.normalize("prior_bucket"))).alias("standing")
    )
    loans = instalment_months(schedule, month, history_months).join(standing, ["loan_id", "month"], "left").select(
        "loan_id", "month", "missed", F.coalesce("standing", F.lit(NO_STANDING)).alias("standing"),
        F.least("open", F.lit(MOST_OPEN)).alias("open"),
    )
    past = F.col("month") < start
    # One row per kind of loan, a few dozen whatever the size of the book; kinds only seen in ``month`` are there with no past.
    kinds = loans.groupBy("standing", "open").agg(F.count_if(past).alias("n"), F.count_if(past & F.col("missed")).alias("k"))
    everyone, alike = Window.partitionBy(F.lit(0)), Window.partitionBy("standing")

    def drawn(k, n, towards):
        return (k + STEADY_AFTER * towards) / (n + STEADY_AFTER)

    overall = F.coalesce(F.try_divide(F.sum("k").over(everyone), F.sum("n").over(everyone)), F.lit(0.5))
    rates = (
        kinds.withColumn("_all", overall)
        .withColumn("_alike", drawn(F.sum("k").over(alike), F.sum("n").over(alike), F.col("_all")))
        .select("standing", "open", drawn(F.col("k"), F.col("n"), F.col("_alike")).alias("risk"))
    )
    return loans.filter(~past).join(F.broadcast(rates), ["standing", "open"]).select("loan_id", "risk")
