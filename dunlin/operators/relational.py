"""Generic relational steps: top-1 per key and the backward as-of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    tiebreak: bool = True,
    few_rows: bool = False,
) -> DataFrame:
    """Keep one row per key: the first under ``order``.

    With ``tiebreak`` the remaining columns are appended, ascending with NULLs
    last, so the survivor is the same whatever the input order or partitioning.
    Spark plans the ``row_number() = 1`` filter as a window group limit, which
    also runs before the shuffle and so trims a hot key map-side.

    That sorts each part of the input as a whole, in memory that grows with the
    files.  Where keys have ``few_rows`` each it trims little, so the rows are then
    dealt out by key first and sorted in parts of a bounded size.
    """
    key_names = {k for k in keys if isinstance(k, str)}
    sort = list(order)
    if tiebreak:
        sort += [F.col(f"`{c}`").asc_nulls_last() for c in df.columns if c not in key_names]
    w = Window.partitionBy(*keys).orderBy(*sort)
    if few_rows:
        df = df.repartition(*keys)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def per_loan(df: DataFrame) -> DataFrame:
    """``df`` for the right side of a join, when it grows with the number of loans.

    Spark then sorts both sides.  It would otherwise gather each such table in the
    driver while it is small, and a report that joins many of them fills the driver's memory.
    """
    return df.hint("merge")


def asof_backward(
    events: DataFrame,
    facts: DataFrame,
    key: str,
    event_day: str,
    fact_day: str,
    fact_cols: Sequence[str],
    lower: Column,
    prefix: str = "",
) -> DataFrame:
    """Attach to each event the latest fact on or before its day and not before ``lower``.

    Facts and events are unioned and ordered per key by day, facts before events
    on the same day; a running ``last(..., ignorenulls)`` then carries the latest
    fact forward.  Each key is sorted once, without pairing every event with
    every fact.  ``lower`` is an expression over the event columns.  Events
    without a qualifying fact keep NULL fact columns.  As in an equi-join, a
    NULL key matches nothing.
    """
    ev_cols = events.columns
    packed = F.struct(*[F.col(fact_day).alias("_day")] + [F.col(c) for c in fact_cols])
    f = facts.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"),
        F.col(fact_day).alias("_d"),
        F.lit(0).alias("_side"),
        packed.alias("_fact"),
        *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in ev_cols],
    )
    e = events.select(
        F.col(key).alias("_k"),
        F.col(event_day).alias("_d"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(facts.select(packed.alias("x")).schema["x"].dataType).alias("_fact"),
        *[F.col(c) for c in ev_cols],
    )
    w = (
        Window.partitionBy("_k")
        .orderBy("_d", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = (
        f.unionByName(e)
        .withColumn("_last", F.last("_fact", ignorenulls=True).over(w))
        .filter(F.col("_side") == 1)
    )
    hit = F.col("_last._day") >= lower
    out = [F.col(c) for c in ev_cols]
    out.append(F.when(hit, F.col("_last._day")).alias(f"{prefix}{fact_day}"))
    out += [F.when(hit, F.col(f"_last.{c}")).alias(f"{prefix}{c}") for c in fact_cols]
    return carried.select(*out)


def asof_forward(
    events: DataFrame,
    facts: DataFrame,
    key: str,
    event_day: str,
    fact_day: str,
    upper: Column,
    prefix: str = "",
) -> DataFrame:
    """Attach to each event the first fact day on or after its day and not after ``upper``.

    The mirror of :func:`asof_backward`: a running ``first(..., ignorenulls)``
    over the following rows, facts after events on the same day so that a
    same-day fact counts.  ``upper`` is an expression over the event columns.
    A NULL key matches nothing.
    """
    ev_cols = events.columns
    f = facts.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.col(fact_day).alias("_d"), F.lit(1).alias("_side"),
        F.col(fact_day).alias("_fact"),
        *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in ev_cols],
    )
    e = events.select(
        F.col(key).alias("_k"), F.col(event_day).alias("_d"), F.lit(0).alias("_side"),
        F.lit(None).cast(facts.schema[fact_day].dataType).alias("_fact"),
        *[F.col(c) for c in ev_cols],
    )
    w = (
        Window.partitionBy("_k")
        .orderBy("_d", "_side")
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    carried = (
        f.unionByName(e)
        .withColumn("_next", F.first("_fact", ignorenulls=True).over(w))
        .filter(F.col("_side") == 0)
    )
    return carried.select(
        *[F.col(c) for c in ev_cols],
        F.when(F.col("_next") <= upper, F.col("_next")).alias(f"{prefix}{fact_day}"),
    )
