"""Validated ingestion of the landed feeds into published tables.

* :func:`publish_loan_days` rebuilds the current loan-day table, partitioned by
  ``event_date``, and quarantines bad rows with a reason.
* :func:`merge_snapshot_batches` merges the daily deliveries, oldest first; the
  result always equals a full rebuild.
* :func:`publish_payments` and :func:`upsert_loan_master` publish the merged
  payment table and the current-state loan master.
* :func:`publish_parsed` keeps the parsed rows of a call log and its rejects.

A table that readers already use is replaced in two steps.  The new rows are
first written whole to a folder of their own beside the table, and marked as
ready; only then do they replace the old ones.  A run that stops before the
mark leaves the old table as it was, and one that stops after it is finished by
the next run, so no row of an earlier delivery is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunlin.operators.payments import merge_payments
from dunlin.operators.snapshot import clean_loan_days, current_loan_days, current_loans, loan_day_checks
from dunlin.sources.schemas import LOAN_DAY_COLUMNS, SCHEMAS
from dunlin.sources.tables import validate

UNDATED = "0000-undated"
READY, DONE = "_READY", "_DONE"

# Overwrites replace only the partitions a write produces.  Set per write, so
# the session's own setting is left alone.
DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def _by_day(df: DataFrame) -> DataFrame:
    """Group rows by day for a partitioned write; adaptive execution sizes the files
    and splits a day that is larger than the target size across tasks."""
    return df.hint("rebalance", "event_date")


def read_loan_days(spark: SparkSession, path: str) -> DataFrame:
    """Read a published loan-day table with its declared schema and column order."""
    return spark.read.schema(SCHEMAS["loan_days"]).parquet(path).select(*LOAN_DAY_COLUMNS)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _mark(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


class _Replacement:
    """New rows of a published table, written beside it before they take effect.

    ``grouped`` rows already come in ranges of the partition column and are written as they are.
    """

    def __init__(self, spark: SparkSession, table: str, by: str | None, whole: bool, grouped: bool = False):
        self.spark, self.table, self.by, self.grouped = spark, table, by, grouped
        self.path = f"{table}.pending/{'whole' if whole else 'days'}-{uuid.uuid4().hex}"

    def write(self, df: DataFrame) -> None:
        """Write rows to the pending folder; with a partition column, only its partitions in ``df`` are replaced there."""
        writer = (_by_day(df) if self.by and not self.grouped else df).write.options(**DYNAMIC).mode("overwrite")
        (writer.partitionBy(self.by) if self.by else writer).parquet(self.path)

    def take_effect(self) -> None:
        """Replace the table's rows and remove the pending folder."""
        fs, p = _fs(self.spark, self.path)
        if not _exists(self.spark, self.table):
            fs.rename(p, _fs(self.spark, self.table)[1])
            return
        _mark(self.spark, f"{self.path}/{READY}")
        _apply(self.spark, self.path, self.table, self.by)
        fs.delete(p, True)


def _apply(spark: SparkSession, pending: str, table: str, by: str | None) -> None:
    rows = spark.read.option("basePath", pending).parquet(pending)
    whole = pending.rsplit("/", 1)[-1].startswith("whole-")
    writer = (_by_day(rows) if by else rows).write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
    (writer.partitionBy(by) if by else writer).parquet(table)


def finish_replacements(spark: SparkSession, table: str, by: str | None = None) -> int:
    """Complete replacements that an earlier run had ready when it stopped; returns how many."""
    fs, folder = _fs(spark, f"{table}.pending")
    if not fs.exists(folder):
        return 0
    ready = [f"{table}.pending/{f.getPath().getName()}" for f in sorted(fs.listStatus(folder), key=lambda f: f.getModificationTime())]
    ready = [path for path in ready if _exists(spark, f"{path}/{READY}") and not _exists(spark, f"{path}/{DONE}")]
    for path in ready:
        _apply(spark, path, table, by)
        _mark(spark, f"{path}/{DONE}")
    return len(ready)


def _replace(spark: SparkSession, df: DataFrame, table: str, by: str | None = None) -> None:
    """Replace a whole table; rows may come from the table itself."""
    new = _Replacement(spark, table, by, whole=True)
    new.write(df)
    new.take_effect()


def _quarantine(spark: SparkSession, bad: DataFrame, path: str) -> None:
    """Add rejected rows (with their ``batch``) that the quarantine does not hold yet."""
    if _exists(spark, path):
        known = spark.read.schema(bad.schema).parquet(path)
        bad = bad.select(*known.columns).subtract(known)
    bad.distinct().write.mode("append").partitionBy("batch").parquet(path)


def publish_loan_days(spark: SparkSession, loan_days: DataFrame, path: str, quarantine_path: str) -> None:
    """Validate the raw snapshot and publish one current row per loan-day under ``path``."""
    good, bad = clean_loan_days(validate(loan_days, "loan_days"))
    finish_replacements(spark, path, "event_date")
    _replace(spark, good, path, "event_date")
    bad.write.mode("overwrite").parquet(quarantine_path)


def delivery_day() -> F.Column:
    """Batch key of a snapshot row: the calendar day it was loaded; rows without one are a batch of their own."""
    return F.coalesce(F.date_format(F.to_date("loaded_at"), "yyyy-MM-dd"), F.lit(UNDATED))


def merge_snapshot_batches(
    spark: SparkSession, loan_days: DataFrame, path: str, quarantine_path: str, batch: F.Column | None = None
) -> int:
    """Merge the snapshot's deliveries by loan and day, oldest first; ``batch`` tells them apart (default: the day loaded).

    The input is read and validated once and staged with the delivery of each row;
    bad rows go from there to the quarantine, which keeps those of earlier
    parts of a delivery.  All deliveries are merged at once, together with the
    published rows of the days touched: the latest ``loaded_at`` wins with a total
    tie-break, so the table is the one that single merges would leave, and merging
    a delivery again, or the rest of one that came in parts, gives the same table
    as a rebuild.  A row is moved between tasks once, however many deliveries
    there are.  The published table changes once, after the last delivery.
    Returns the number of deliveries.
    """
    finish_replacements(spark, path, "event_date")
    pending = loan_day_checks(validate(loan_days, "loan_days")).withColumn("batch", delivery_day() if batch is None else batch)
    staging = f"{path}.staging/{uuid.uuid4().hex}"
    pending.write.parquet(staging)
    staged_fields = [*SCHEMAS["loan_days"].fields, T.StructField("_reason", T.StringType()), T.StructField("batch", T.StringType())]
    staged = spark.read.schema(T.StructType(staged_fields)).parquet(staging)
    # Bad rows are few: the NOT NULL filter reaches the scan and skips row groups without any.
    _quarantine(spark, staged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"), quarantine_path)
    good = staged.filter(F.col("_reason").isNull())
    plan = good.groupBy("batch").agg(F.collect_set("event_date").alias("dates")).collect()
    if plan:
        rows = good.select(*LOAN_DAY_COLUMNS)
        if _exists(spark, path):
            touched = sorted(set().union(*(delivery["dates"] for delivery in plan)))
            rows = rows.unionByName(read_loan_days(spark, path).filter(F.col("event_date").isin(touched)))
        new = _Replacement(spark, path, "event_date", whole=False, grouped=True)
        new.write(current_loan_days(rows, by_day=True))
        new.take_effect()
    fs, p = _fs(spark, staging)
    fs.delete(p, True)
    return len(plan)


def merge_snapshot_batch(spark: SparkSession, rows: DataFrame, path: str, quarantine_path: str, batch_id: str) -> None:
    """Merge one delivery, named ``batch_id`` in the quarantine, into the published table at ``path``."""
    merge_snapshot_batches(spark, rows, path, quarantine_path, F.lit(batch_id))


def publish_payments(spark: SparkSession, payments: DataFrame, path: str) -> None:
    """Write the merged payment table (one row per transaction id)."""
    finish_replacements(spark, path)
    _replace(spark, merge_payments(validate(payments, "payments")), path)


def upsert_loan_master(spark: SparkSession, versions: DataFrame, path: str) -> None:
    """Merge loan master versions into the current-state table at ``path`` (latest wins).

    Applying the same versions again, in any order or any number of times,
    leaves the table unchanged.
    """
    finish_replacements(spark, path)
    merged = validate(versions, "loans")
    if _exists(spark, path):
        merged = merged.unionByName(spark.read.schema(SCHEMAS["loans"]).parquet(path))
    _replace(spark, current_loans(merged), path)


def publish_parsed(spark: SparkSession, parsed: DataFrame, raw: str, reason: str, path: str, quarantine_path: str) -> DataFrame:
    """Keep a log's parsed rows under ``path`` and its rejected ones in the quarantine; returns the parsed rows.

    ``parsed`` has a row per log entry, with ``_ok`` false where the text ``raw``
    could not be read.  The log is parsed once, and only rejected rows keep their text.
    """
    rejected = F.when(~F.col("_ok"), F.col(raw)).alias(raw)
    parsed.select(*(rejected if c == raw else F.col(c) for c in parsed.columns)).write.mode("overwrite").parquet(path)
    kept = spark.read.schema(parsed.schema).parquet(path)
    kept.filter(~F.col("_ok")).select("created_at", raw, F.lit(reason).alias("reason")).write.mode("overwrite").parquet(quarantine_path)
    return kept
