"""Published tables brought up to date delivery by delivery, with a report of what each one changed.

A delivery touches some days or months of a table.  Only their rows are worked
out again, from all that has been delivered so far; the others are carried over.
The small tables without such a column are built again.  The result equals a full
rebuild.  Each delivery writes new folders beside the
earlier ones and counts as published once its report is there.  A run that stops
before that leaves readers on the delivery before, and the next run does it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dunlin.config import DEFAULT, RunConfig
from dunlin.functions.dates import month_start, to_local
from dunlin.operators import calls as C
from dunlin.operators.ledger import reconcile_ledger
from dunlin.operators.payments import merge_payments
from dunlin.operators.snapshot import bucket_distribution_daily, clean_loan_days, current_loans
from dunlin.sources.storage import is_complete
from dunlin.sources.tables import Tables

CHANGES = "table_name string, row_count bigint, added bigint, changed bigint, removed bigint"


@dataclass(frozen=True)
class Published:
    """How a table follows from one feed.

    ``part`` is a day or month column of the table and the same value over the
    feed's rows: a row of the table depends only on feed rows of its own part.
    ``came`` is the table's column with the arrival of a row, where each row is
    one that was delivered and stands for its key.  ``upstream`` is another table
    that this one also follows from, and how.
    """

    feed: str
    arrival: str
    key: tuple[str, ...]
    build: Callable[[DataFrame, RunConfig], DataFrame]
    part: Callable[[RunConfig], tuple[str, Column]] | None = None
    came: str | None = None
    upstream: tuple[str, Callable[[DataFrame], DataFrame]] | None = None


def _ai_call_days(calls: DataFrame, cfg: RunConfig) -> DataFrame:
    parsed, _ = C.parse_voice_calls(calls, cfg.local_offset_minutes, cfg.answer_seconds)
    return C.ai_call_days(parsed, cfg.campaign)


def _ledger_months(ledger: DataFrame, cfg: RunConfig) -> DataFrame:
    # Dealt out by loan first, so that no task sorts a large file's part as a whole.
    return reconcile_ledger(ledger.repartition("loan_id"))


TABLES = {
    "ingest_loan_days": Published(
        "loan_days", "loaded_at", ("loan_id", "event_date"), lambda df, cfg: clean_loan_days(df)[0],
        part=lambda cfg: ("event_date", F.col("event_date")), came="loaded_at",
    ),
    "current_loan_master": Published("loans", "updated_at", ("loan_id",), lambda df, cfg: current_loans(df), came="updated_at"),
    "ingest_payments": Published(
        "payments", "transaction_date", ("transaction_id",), lambda df, cfg: merge_payments(df), came="transaction_date",
    ),
    "ai_call_days": Published(
        "voice_calls", "created_at", ("loan_id", "call_date"), _ai_call_days,
        part=lambda cfg: ("call_date", F.to_date(to_local("created_at", cfg.local_offset_minutes))),
    ),
    "reconcile_ledger": Published(
        "charge_ledger", "event_date", ("loan_id", "ledger_month"), _ledger_months,
        part=lambda cfg: ("ledger_month", month_start("event_date")), came="ledger_date",
    ),
    "bucket_distribution_daily": Published(
        "loan_days", "loaded_at", ("event_date", "partner_name", "bucket_group"),
        lambda df, cfg: bucket_distribution_daily(clean_loan_days(df)[0]),
        part=lambda cfg: ("event_date", F.col("event_date")), upstream=("ingest_loan_days", bucket_distribution_daily),
    ),
}


def _among(column: Column, values: Sequence[dt.date | None]) -> Column:
    """Whether ``column`` has one of the values, NULL included; never NULL itself."""
    return F.coalesce(column.isin([v for v in values if v is not None]), F.lit(False)) | (column.isNull() & F.lit(None in values))


def _changes(key: Sequence[str], before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many keys were added, changed and removed between two states of the same rows."""
    values = F.struct(*(c for c in after.columns if c not in key))
    states = after.select(*key, F.lit(None).cast(after.select(values).schema[0].dataType).alias("old"), values.alias("new"))
    states = states.unionByName(before.select(*key, values.alias("old"), F.lit(None).cast(states.schema["new"].dataType).alias("new")))
    by_key = states.groupBy(*key).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return by_key.agg(
        F.count_if(new & ~old).alias("added"),
        F.count_if(new & old & ~F.col("new").eqNullSafe(F.col("old"))).alias("changed"), F.count_if(old & ~new).alias("removed"),
    )


def _folder(root: str, name: str, delivery: int) -> str:
    return f"{root}/{name}/delivery={delivery}"


def _touched_parts(feeds: Tables, feed: str, cuts: Sequence[dt.date], cfg: RunConfig) -> list[dict[str, list[dt.date | None]]]:
    """The days or months of each table from ``feed`` that the deliveries from the first of ``cuts`` on touch.

    One entry per delivery, by table.  The feed is read once for all of them.
    """
    tables = {name: table for name, table in TABLES.items() if table.feed == feed and table.part}
    came = F.col(next(iter(tables.values())).arrival)
    # Rows without an arrival time come with the last, open delivery.
    later = F.coalesce(reduce(Column.__add__, [(came >= F.lit(cut)).cast("int") for cut in cuts]), F.lit(len(cuts)))
    rows = getattr(feeds, feed).filter((came >= F.lit(cuts[0])) | came.isNull())
    # Days or months, so they are few however large the table is.
    found = rows.select(later.alias("_delivery"), *(table.part(cfg)[1].alias(name) for name, table in tables.items())).distinct().collect()
    return [{name: list({r[name] for r in found if r["_delivery"] == n}) for name in tables} for n in range(1, len(cuts) + 1)]


def _refresh_table(
    feeds: Tables, root: str, name: str, delivery: int, since: dt.date | None, until: dt.date | None, cfg: RunConfig,
    rows_before: int | None = None, parts: Sequence[dt.date | None] | None = None,
) -> DataFrame:
    """Write ``name`` as it is after this delivery; returns its row of the report.

    ``rows_before`` is the table's row count after the previous delivery and ``parts``
    are the days or months that this one touches, where they are known.
    Rows are counted as they are written, so the table is not read again for it.
    """
    spark, table = feeds.spark, TABLES[name]
    delivered = getattr(feeds, table.feed)
    # Rows without an arrival time come with the last, open delivery.
    delivered = delivered if until is None else delivered.filter(F.col(table.arrival) < F.lit(until))

    def built(touched: Callable[[Column], Column] | None = None) -> DataFrame:
        part, of_feed = table.part(cfg) if touched else (None, None)
        if table.upstream:
            source, follow = table.upstream
            rows = spark.read.parquet(_folder(root, source, delivery))
            return follow(rows.filter(touched(F.col(part))) if touched else rows)
        return table.build(delivered.filter(touched(of_feed)) if touched else delivered, cfg)

    def arrived(column: str) -> Column:
        return (F.col(column) >= F.lit(since)) | F.col(column).isNull()

    path = _folder(root, name, delivery)
    before = None if delivery == 1 else spark.read.parquet(_folder(root, name, delivery - 1))
    if before is None or table.part is None:
        rows = built()
    else:
        part, _ = table.part(cfg)
        if parts is None:
            parts = _touched_parts(feeds, table.feed, [cut for cut in (since, until) if cut], cfg)[0][name]
        rows = before.filter(~_among(F.col(part), parts)).unionByName(built(lambda column: _among(column, parts)))
    written, came = Observation(), F.lit(False) if before is None or table.came is None else arrived(table.came)
    rows.observe(written, F.count(F.lit(1)).alias("rows"), F.count_if(came).alias("came")).write.mode("overwrite").parquet(path)
    row_count = written.get["rows"]
    if before is None:
        changes = _counts(spark, row_count, 0)
    elif table.came:
        # No key goes away, and a row that did not come with this delivery stood for its key before.
        added = row_count - (before.count() if rows_before is None else rows_before)
        changes = _counts(spark, added, written.get["came"] - added)
    else:
        changes = _changes(table.key, *(state.filter(_among(F.col(part), parts)) for state in (before, spark.read.parquet(path))))
    return changes.withColumns({"table_name": F.lit(name), "row_count": F.lit(row_count).cast("long")})


def _counts(spark: SparkSession, added: int, changed: int) -> DataFrame:
    return spark.range(1).select(*(F.lit(n).cast("long").alias(c) for c, n in {"added": added, "changed": changed, "removed": 0}.items()))


def refresh(feeds: Tables, root: str, cuts: Sequence[dt.date], cfg: RunConfig = DEFAULT) -> DataFrame:
    """Take in all deliveries that ``root`` does not hold yet; returns the report of every delivery.

    ``cuts`` are the midnights between deliveries; the last delivery has the rows
    from the last cut on.  A delivery is taken once, when it is whole.
    """
    spark = feeds.spark
    touched: dict[int, dict[str, list[dt.date | None]]] = {}
    for delivery, (since, until) in enumerate(zip([None, *cuts], [*cuts, None], strict=True), 1):
        report = _folder(root, "changes", delivery)
        if not is_complete(spark, report):
            if delivery > 1 and not touched:
                for feed in sorted({t.feed for t in TABLES.values() if t.part}):
                    for n, parts in enumerate(_touched_parts(feeds, feed, cuts[delivery - 2 :], cfg), delivery):
                        touched.setdefault(n, {}).update(parts)
            earlier = [] if delivery == 1 else spark.read.schema(CHANGES).parquet(_folder(root, "changes", delivery - 1)).collect()
            row_counts = {r.table_name: r.row_count for r in earlier}
            # Spark works at once on all tables that come from feeds alone, then on those that follow from them.
            one = inheritable_thread_target(spark)(
                lambda name: _refresh_table(
                    feeds, root, name, delivery, since, until, cfg, row_counts.get(name), touched.get(delivery, {}).get(name)
                )
            )
            with ThreadPoolExecutor(len(TABLES)) as pool:
                rows = [row for late in (False, True) for row in pool.map(one, [n for n, t in TABLES.items() if bool(t.upstream) == late])]
            reduce(DataFrame.unionByName, rows).coalesce(1).write.mode("overwrite").parquet(report)
    return spark.read.schema(f"{CHANGES}, delivery int").parquet(f"{root}/changes").select(
        "delivery", "table_name", "row_count", "added", "changed", "removed"
    )


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` as it is after the last delivery that was taken in whole."""
    last = spark.read.schema(f"{CHANGES}, delivery int").parquet(f"{root}/changes").agg(F.max("delivery")).first()[0]
    return spark.read.parquet(_folder(root, name, last))
