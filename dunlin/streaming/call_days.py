"""Bot call outcomes maintained continuously from the call logs read as streams.

Both jobs read a folder of Parquet files as they land, tolerate rows that
arrive up to ``lateness`` late, and write each micro-batch's changed keys to a
change log under the sink, one folder per batch id.  A replayed batch
overwrites its own folder, and the checkpoint holds the streaming state, so a
stop and restart at any point counts no call twice.  The current table is the
latest change per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.config import DEFAULT
from dunlin.functions.dates import month_start, to_local
from dunlin.operators.calls import REFUSAL_REASONS, VOICE_CALL_COLUMNS, parse_call_attempts_all, parse_voice_calls_all
from dunlin.operators.relational import latest_per_key
from dunlin.streaming.files import change_log_writer, feed_stream

CALL_DAY_COLUMNS = [
    "loan_id", "call_date", "call_month", "total_duration", "connected_flag", "ptp_flag", "rpc_flag",
    "answered_flag", *REFUSAL_REASONS.values(),
]


def _delay(lateness_days: int) -> str:
    # The watermark is kept on the local day, which trails the call time by up to a day.
    return f"{lateness_days + 1} days"


def _flag(cond) -> F.Column:
    return F.max(F.when(cond, 1).otherwise(0)).cast("int")


def voice_call_days_stream(
    spark: SparkSession, source_folder: str, campaign: str = DEFAULT.campaign, lateness_days: int = 3,
    files_per_trigger: int | None = None, offset_minutes: int = DEFAULT.local_offset_minutes,
    answer_seconds: int = DEFAULT.answer_seconds,
) -> DataFrame:
    """Streaming per loan and local day bot call outcomes (update mode)."""
    raw = feed_stream(spark, source_folder, "voice_calls", files_per_trigger)
    calls = (
        parse_voice_calls_all(raw, offset_minutes, answer_seconds)
        .filter(F.col("_ok") & (F.col("campaign_id") == campaign.lower()) & F.col("loan_id").isNotNull())
        .withColumn("_day_ts", F.col("call_date").cast("timestamp"))
        .withWatermark("_day_ts", _delay(lateness_days))
        .dropDuplicates([*VOICE_CALL_COLUMNS, "_insights_digest", "_day_ts"])
    )
    reason = F.lower("refusal_reason")
    return calls.groupBy("loan_id", "call_date", "_day_ts").agg(
        F.sum("call_duration").alias("total_duration"),
        _flag(F.lower("ptp_value") == "yes").alias("ptp_flag"),
        _flag(F.col("rpc")).alias("rpc_flag"),
        _flag(F.col("answered") == 1).alias("answered_flag"),
        *[_flag(reason == r).alias(n) for r, n in REFUSAL_REASONS.items()],
    ).select(
        "loan_id", "call_date", month_start("call_date").alias("call_month"), "total_duration",
        F.lit(1).alias("connected_flag"), "ptp_flag", "rpc_flag", "answered_flag", *REFUSAL_REASONS.values(),
    )


def run_voice_call_days(
    spark: SparkSession, source_folder: str, sink: str, checkpoint: str, campaign: str = DEFAULT.campaign,
    lateness_days: int = 3, files_per_trigger: int | None = None, available_now: bool = True,
):
    """Start (or resume) the bot call-day stream; with ``available_now`` it stops when caught up."""
    s = voice_call_days_stream(spark, source_folder, campaign, lateness_days, files_per_trigger)
    w = s.writeStream.outputMode("update").foreachBatch(change_log_writer(sink)).option("checkpointLocation", checkpoint)
    q = (w.trigger(availableNow=True) if available_now else w).start()
    if available_now:
        q.awaitTermination()
    return q


def read_voice_call_days(spark: SparkSession, sink: str) -> DataFrame:
    """Current bot call days: the latest change per loan-day in the change log."""
    log = spark.read.parquet(sink)
    return latest_per_key(log, ["loan_id", "call_date"], [F.col("_batch_id").desc()], tiebreak=False).select(
        *CALL_DAY_COLUMNS
    )


def attempt_days_stream(
    spark: SparkSession, source_folder: str, campaign: str = DEFAULT.campaign, lateness_days: int = 3,
    files_per_trigger: int | None = None, offset_minutes: int = DEFAULT.local_offset_minutes,
) -> DataFrame:
    """Streaming set of (loan, local day) with a bot attempt; each appears once."""
    raw = feed_stream(spark, source_folder, "call_attempts", files_per_trigger)
    a = (
        parse_call_attempts_all(raw)
        .filter(F.col("_ok") & (F.lower("campaign_id") == campaign.lower()) & F.col("loan_id").isNotNull())
        .select("loan_id", F.to_date(to_local("created_at", offset_minutes)).alias("day"))
        .withColumn("_day_ts", F.col("day").cast("timestamp"))
        .withWatermark("_day_ts", _delay(lateness_days))
    )
    return a.groupBy("loan_id", "day", "_day_ts").agg(F.count(F.lit(1)).alias("_n")).select("loan_id", "day")


def run_attempt_days(
    spark: SparkSession, source_folder: str, sink: str, checkpoint: str, campaign: str = DEFAULT.campaign,
    lateness_days: int = 3, files_per_trigger: int | None = None, available_now: bool = True,
):
    """Start (or resume) the attempt-day stream; with ``available_now`` it stops when caught up."""
    s = attempt_days_stream(spark, source_folder, campaign, lateness_days, files_per_trigger)
    w = s.writeStream.outputMode("update").foreachBatch(change_log_writer(sink)).option("checkpointLocation", checkpoint)
    q = (w.trigger(availableNow=True) if available_now else w).start()
    if available_now:
        q.awaitTermination()
    return q


def read_attempt_days(spark: SparkSession, sink: str) -> DataFrame:
    """Days with an attempt per loan and month, counted over the distinct loan-days logged."""
    log = spark.read.parquet(sink).select("loan_id", "day").distinct()
    return log.groupBy("loan_id", month_start("day").alias("call_month")).agg(
        F.count(F.lit(1)).alias("attempt_days")
    )
