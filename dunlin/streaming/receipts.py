"""Payments taken in continuously from both payment feeds.

Each micro-batch adds one row per transaction to a change log.  Which feed's row
counts is settled over the whole log, since the preferred one may arrive days
after the other.  A replayed batch overwrites its own folder, so a stop and
restart at any point counts no payment twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dunlin.operators.payments import merge_payments, preferred_payments
from dunlin.sources.schemas import SCHEMAS
from dunlin.streaming.files import change_log_writer, feed_stream


def run_receipts(
    spark: SparkSession, source_folder: str, sink: str, checkpoint: str, files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start (or resume) the payment stream; with ``available_now`` it stops when caught up."""
    log = change_log_writer(sink)
    w = (
        feed_stream(spark, source_folder, "payments", files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: log(preferred_payments(batch), batch_id))
        .option("checkpointLocation", checkpoint)
    )
    q = (w.trigger(availableNow=True) if available_now else w).start()
    if available_now:
        q.awaitTermination()
    return q


def read_receipts(spark: SparkSession, sink: str) -> DataFrame:
    """The merged payments received so far, one row per transaction id."""
    return merge_payments(spark.read.schema(SCHEMAS["payments"]).parquet(sink))
