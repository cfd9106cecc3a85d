"""Calling funnel: dial attempts, connected calls, field visits and monthly paid status.

Attempts and connects are first reduced to one row per phone, loan and day,
and only then joined to the monthly risk segments, so a loan the bot redials
all day long does not fan out through the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.config import DEFAULT
from dunlin.functions.dates import month_start, to_local
from dunlin.functions.text import md5_lower64
from dunlin.operators.calls import VOICE_CALL_COLUMNS
from dunlin.operators.relational import latest_per_key


def _segments(segments: DataFrame) -> DataFrame:
    return segments.select(
        F.col("loan_id").alias("_seg_loan"), month_start("etl_date").alias("_seg_month"), "new_segments"
    )


def _tag_segments(df: DataFrame, day: str, segments: DataFrame) -> DataFrame:
    """Left join every segment row of the same loan and calendar month (repeats multiply)."""
    s = _segments(segments)
    j = df.join(
        s,
        (df["loan_id"] == s["_seg_loan"]) & (month_start(df[day]) == s["_seg_month"]),
        "left",
    )
    return j.drop("_seg_loan", "_seg_month")


def latest_segments(segments: DataFrame) -> DataFrame:
    """One segment per loan and month: the latest ``etl_date``, then the smallest value."""
    return latest_per_key(
        segments.withColumn("_m", month_start("etl_date")), ["loan_id", "_m"], [F.col("etl_date").desc()]
    ).drop("_m")


def funnel_attempts(
    attempts: DataFrame, segments: DataFrame, campaigns: Sequence[str] = DEFAULT.funnel_campaigns,
    attempt_clock: str = "utc", latest_segment: bool = False,
    offset_minutes: int = DEFAULT.local_offset_minutes,
) -> DataFrame:
    """Dial attempts per phone, loan, day and risk segment.

    ``attempts`` are parsed attempt rows; they are taken distinct.  Attempts are
    counted on the UTC day by default (``attempt_clock='local'`` uses the local
    day, as connects do), and every segment row of the month counts unless
    ``latest_segment`` keeps only the month's latest one.
    """
    a = attempts.filter(F.lower("campaign_id").isin(*[c.lower() for c in campaigns]) & F.col("phone").isNotNull()).distinct()
    if attempt_clock == "local":
        a = a.withColumn("attempt_date", F.to_date(to_local("created_at", offset_minutes)))
    elif attempt_clock != "utc":
        raise ValueError(f"unknown attempt clock {attempt_clock!r}")
    a = a.groupBy("phone", "loan_id", "attempt_date").agg(F.sum(F.coalesce("attempts", F.lit(0))).alias("attempts"))
    if latest_segment:
        segments = latest_segments(segments)
    return (
        _tag_segments(a, "attempt_date", segments)
        .groupBy("phone", "loan_id", "attempt_date", "new_segments")
        .agg(F.sum("attempts").cast("bigint").alias("attempts"))
    )


def funnel_connects(
    calls: DataFrame, segments: DataFrame, campaigns: Sequence[str] = DEFAULT.funnel_campaigns
) -> DataFrame:
    """Answered calls, talk time, RPC and PTP per hashed phone, loan, local day and segment.

    ``calls`` is :func:`dunlin.operators.calls.parse_voice_calls_all` output
    (rows with an object ``metadata``).  A call is answered when its status is
    present and not voicemail.
    """
    c = (
        calls.filter(
            F.col("_ok") & F.col("campaign_id").isin(*[x.lower() for x in campaigns]) & F.col("phone_hash").isNotNull()
        )
        .select(*VOICE_CALL_COLUMNS, "_insights_digest", "phone_hash")
        .distinct()
    )
    answered = F.col("call_status").isNotNull() & (F.lower("call_status") != "voicemail")
    per_day = c.groupBy("phone_hash", "loan_id", "call_date").agg(
        F.count(F.when(answered, 1)).alias("answered_calls"),
        F.sum(F.when(answered, F.col("call_duration"))).alias("talk_time"),
        F.count(F.when(F.col("rpc"), 1)).alias("rpc_calls"),
        F.count(F.when(F.lower("ptp_value") == "yes", 1)).alias("ptp_calls"),
    )
    return (
        _tag_segments(per_day, "call_date", segments)
        .groupBy("phone_hash", "loan_id", "call_date", "new_segments")
        .agg(
            F.sum("answered_calls").cast("bigint").alias("answered_calls"),
            F.coalesce(F.sum("talk_time"), F.lit(0)).cast("bigint").alias("talk_time"),
            F.sum("rpc_calls").cast("bigint").alias("rpc_calls"),
            F.sum("ptp_calls").cast("bigint").alias("ptp_calls"),
        )
    )


def first_field_visit(allocations: DataFrame) -> DataFrame:
    """First day per loan and month that a field-role user was allocated or acted on it."""
    f = allocations.filter(F.lower("user_role").contains("field"))
    return f.groupBy("loan_id", month_start("event_ts").alias("visit_month")).agg(
        F.to_date(F.min("event_ts")).alias("first_visit_date")
    )


def phone_pseudonyms(calls: DataFrame) -> DataFrame:
    """Raw phone to hashed phone, as recorded side by side in the connected-call log."""
    return (
        calls.filter(F.col("_ok") & F.col("phone").isNotNull() & F.col("phone_hash").isNotNull())
        .select("phone", "phone_hash")
        .distinct()
    )


def calling_funnel(
    attempts: DataFrame, connects: DataFrame, pseudonyms: DataFrame | None, resolution: DataFrame
) -> DataFrame:
    """Attempt rows with the connects of the same phone, loan, day and segment, and the loan's monthly paid status.

    Each attempt row appears once, so attempts may be summed over the result.
    ``pseudonyms`` give the raw phone of a hashed one, under which connects are
    added up; without them the attempt phone is hashed as the low 64 bits of its
    MD5.  Both sides must count days by the same clock.
    """
    keys = ["phone", "loan_id", "day", "new_segments"]
    c = connects.withColumnRenamed("call_date", "day")
    a = attempts.withColumnRenamed("attempt_date", "day")
    if pseudonyms is None:
        a = a.withColumn("_phone", md5_lower64("phone").cast("string"))
        c = c.withColumn("phone", F.col("phone_hash"))
    else:
        a = a.withColumn("_phone", F.col("phone"))
        c = c.join(pseudonyms.groupBy("phone_hash").agg(F.min("phone").alias("phone")), "phone_hash")
    measures = ["answered_calls", "talk_time", "rpc_calls", "ptp_calls"]
    c = c.groupBy(*keys).agg(F.min("phone_hash").alias("phone_hash"), *(F.sum(m).alias(m) for m in measures))
    c = c.select(*(F.col(k).alias(f"connect_{k}") for k in keys), "phone_hash", *measures)
    j = a.join(
        c,
        (F.col("_phone") == F.col("connect_phone")) & (F.col("day") == F.col("connect_day"))
        & F.col("loan_id").eqNullSafe(F.col("connect_loan_id")) & F.col("new_segments").eqNullSafe(F.col("connect_new_segments")),
        "left",
    )
    r = resolution.select(
        F.col("loan_id").alias("payment_loan_id"), F.col("due_month").alias("_due_month"),
        "first_due_date", "first_payment_date", "resolution",
    )
    j = j.join(r, (F.col("loan_id") == F.col("payment_loan_id")) & (month_start("day") == F.col("_due_month")), "left")
    return j.select(
        "phone", "loan_id", F.col("day").alias("attempt_date"), "new_segments", "attempts", "phone_hash",
        *measures, "payment_loan_id", "first_due_date", "first_payment_date", "resolution",
    )
