"""Monthly plan targets: checkpoint pivot and daily interpolation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.config import DEFAULT
from dunlin.functions.text import percent_fraction

# Output column for each (checkpoint, metric) cell of the plan sheet.
CHECKPOINT_COLUMNS = {
    ("10th", "Res%"): "r10",
    ("10th", "RB%"): "rb10",
    ("20th", "Res%"): "r20",
    ("20th", "RB%"): "rb20",
    ("Month End", "Res%"): "rme",
    ("Month End", "RB%"): "rbme",
}

SHEET_KEYS = ["region", "region_sort", "bucket", "bucket_sort", "month", "month_sort"]


def pivot_checkpoints(targets: DataFrame) -> DataFrame:
    """One row per region, bucket and month with six checkpoint targets as fractions.

    Cells entered twice take the maximum; a missing or unreadable cell gives 0.
    """
    t = targets.withColumn("_v", percent_fraction("value"))
    aggs = [
        F.coalesce(
            F.max(F.when((F.col("checkpoint") == cp) & (F.col("metric") == m), F.col("_v"))), F.lit(0.0)
        ).alias(name)
        for (cp, m), name in CHECKPOINT_COLUMNS.items()
    ]
    return t.groupBy(*SHEET_KEYS).agg(*aggs)


def _curve(d: F.Column, length: F.Column, a: F.Column, b: F.Column, c: F.Column) -> F.Column:
    return (
        F.when(d <= 10, a / 10 * (d - 1))
        .when(d <= 20, (b - a) / 10 * (d - 11) + a)
        .when(d == length, c)
        .otherwise((c - b) / (length - 20) * (d - 21) + b)
    )


def interpolate_targets(wide: DataFrame, first_month=DEFAULT.first_target_month, ordered: bool = False) -> DataFrame:
    """Daily target curve per region and bucket for each month of the sheet.

    The month is ``first_month`` plus ``month_sort - 1`` months; each of its days
    gets the piecewise-linear resolution and roll-back targets.  ``ordered``
    sorts by the sheet's region, bucket and month order, then day.
    """
    start = F.add_months(F.lit(first_month), F.col("month_sort") - 1)
    days = wide.select(
        "*", F.explode(F.sequence(start, F.last_day(start))).alias("target_date")
    )
    d = F.dayofmonth("target_date")
    length = F.dayofmonth(F.last_day("target_date"))
    out = days.select(
        "region", "bucket", "target_date",
        _curve(d, length, F.col("r10"), F.col("r20"), F.col("rme")).alias("res_pct"),
        _curve(d, length, F.col("rb10"), F.col("rb20"), F.col("rbme")).alias("rb_pct"),
        "region_sort", "bucket_sort", "month_sort",
    )
    if ordered:
        # The sheet is hand-kept and small (regions x buckets x months x days), so a global sort is cheap.
        out = out.orderBy("region_sort", "bucket_sort", "month_sort", "target_date")
    return out.drop("region_sort", "bucket_sort", "month_sort")
