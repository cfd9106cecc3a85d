"""Bot and agency call logs: parsing, per-day outcomes and monthly roll-ups.

"Answered" has three meanings in collections reporting, and each is kept:

* bot call days: one call of at least ``answer_seconds`` seconds;
* agency call days: one call with talk time of at least ``answer_seconds``;
* the calling funnel: a call status that is present and not voicemail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.config import DEFAULT
from dunlin.functions import json as J
from dunlin.functions.dates import month_start, to_local
from dunlin.functions.text import hms_seconds, last_chars
from dunlin.operators.relational import latest_per_key

# Refusal reasons recorded by the call-outcome classifier, compared lower-case,
# with the flag column each one sets.
REFUSAL_REASONS = {
    "grievance or dispute": "grievance_flag",
    "salary issue": "salary_issue_flag",
    "business loss": "business_loss_flag",
    "job loss": "job_loss_flag",
    "medical issue": "medical_issue_flag",
    "financial problem": "financial_problem_flag",
}

# Agency dispositions that count as a promise to pay, compared lower-case.
PTP_DISPOSITIONS = ("promise to pay", "future ptp")

# Why a log row is rejected.
BAD_METADATA = "metadata is not a JSON object"
BAD_REQUEST = "request_data is not a JSON object"

VOICE_CALL_COLUMNS = [
    "call_time", "call_date", "loan_id", "campaign_id", "call_duration", "answered", "phone",
    "ptp_value", "rpc", "refusal_reason", "call_status",
]


def _digest(text: str) -> F.Column:
    """SHA-256 of a text column as 32 bytes; NULL for NULL."""
    return F.unhex(F.sha2(F.col(text), 256))


def _flag(cond) -> F.Column:
    return F.max(F.when(cond, 1).otherwise(0)).cast("int")


# --------------------------------------------------------------------------- bot calls


def parse_voice_calls_all(
    calls: DataFrame, offset_minutes: int = DEFAULT.local_offset_minutes,
    answer_seconds: int = DEFAULT.answer_seconds,
) -> DataFrame:
    """Typed view of every connected-call row, with ``_ok`` and a digest of the raw insights.

    ``_insights_digest`` is the SHA-256 of the raw insights text: duplicate
    calls are recognised by it instead of by the text itself, so the
    de-duplication shuffles (and a stream keeps in its state) 32 bytes per
    call rather than the whole classifier output.

    ``_ok`` is false when ``metadata`` is not a JSON object; such rows are the
    quarantine of :func:`parse_voice_calls`.
    """
    staged = J.with_parsed(
        calls, "created_at", "metadata", "result_insights", _md="metadata", _ri="result_insights"
    )
    dur = F.round(J.get(F.col("_md"), "$.callDuration", "decimal(20,3)"), 0).cast("bigint")
    return staged.select(
        J.is_object("metadata", F.col("_md")).alias("_ok"),
        "created_at",
        "metadata",
        to_local("created_at", offset_minutes).alias("call_time"),
        F.to_date(to_local("created_at", offset_minutes)).alias("call_date"),
        J.first_filled(
            J.get(F.col("_md"), "$.dynamicVariables.loan_id"),
            J.get(F.col("_md"), "$.dynamicVariables.loan_Id"),
        ).alias("loan_id"),
        F.lower(J.get(F.col("_md"), "$.campaignId")).alias("campaign_id"),
        dur.alias("call_duration"),
        F.when(dur >= answer_seconds, 1).otherwise(0).alias("answered"),
        last_chars(J.get(F.col("_md"), "$.dynamicVariables.phone"), 10).alias("phone"),
        F.coalesce(
            J.get(F.col("_ri"), "$.data['Payment Intent Classification'].value"), F.lit("NA")
        ).alias("ptp_value"),
        J.get(F.col("_ri"), "$.data['Right Party Contact'].value", "boolean").alias("rpc"),
        J.get(F.col("_ri"), "$.data['Refusal to Pay Classification'].value").alias("refusal_reason"),
        J.get(F.col("_ri"), "$.data.Open.value.callStatus").alias("call_status"),
        J.get(F.col("_md"), "$.phone").alias("phone_hash"),
        _digest("result_insights").alias("_insights_digest"),
    )


def distinct_voice_calls(parsed: DataFrame) -> DataFrame:
    """One row per distinct readable call of :func:`parse_voice_calls_all`."""
    return parsed.filter("_ok").select(*VOICE_CALL_COLUMNS, "_insights_digest").distinct().drop("_insights_digest")


def parse_voice_calls(
    calls: DataFrame, offset_minutes: int = DEFAULT.local_offset_minutes,
    answer_seconds: int = DEFAULT.answer_seconds,
) -> tuple[DataFrame, DataFrame]:
    """One typed row per distinct bot call, plus the quarantined rows.

    A call logged by both feeds counts once: rows are distinct on every output
    column together with the SHA-256 digest of the raw insights text.
    """
    allrows = parse_voice_calls_all(calls, offset_minutes, answer_seconds)
    bad = allrows.filter(~F.col("_ok")).select("created_at", "metadata", F.lit(BAD_METADATA).alias("reason"))
    return distinct_voice_calls(allrows), bad


def ai_call_days(calls: DataFrame, campaign: str = DEFAULT.campaign) -> DataFrame:
    """Per loan and local day: talk time, connection, answer, PTP, RPC and refusal flags.

    ``calls`` are distinct parsed calls (:func:`parse_voice_calls`).
    """
    c = calls.filter((F.col("campaign_id") == campaign.lower()) & F.col("loan_id").isNotNull())
    reason = F.lower("refusal_reason")
    aggs = [
        F.sum("call_duration").alias("total_duration"),
        F.lit(1).alias("connected_flag"),
        _flag(F.lower("ptp_value") == "yes").alias("ptp_flag"),
        _flag(F.col("rpc")).alias("rpc_flag"),
        _flag(F.col("answered") == 1).alias("answered_flag"),
    ] + [_flag(reason == r).alias(name) for r, name in REFUSAL_REASONS.items()]
    return (
        c.groupBy("loan_id", "call_date")
        .agg(*aggs)
        .select(
            "loan_id", "call_date", month_start("call_date").alias("call_month"),
            "total_duration", F.col("connected_flag").cast("int"), "ptp_flag", "rpc_flag",
            "answered_flag", *REFUSAL_REASONS.values(),
        )
    )


def ai_monthly_call_metrics(days: DataFrame, refusals: bool = False) -> DataFrame:
    """Roll bot call days up to loan and month; these count days with a call, not calls.

    ``refusals`` adds the days with each reason for refusing to pay.
    """
    reasons = [F.sum(f).cast("bigint").alias(f.replace("_flag", "_days")) for f in REFUSAL_REASONS.values()]
    return days.groupBy("loan_id", "call_month").agg(
        F.count(F.lit(1)).alias("call_days"),
        F.sum("connected_flag").cast("bigint").alias("connected_days"),
        F.sum("answered_flag").cast("bigint").alias("answered_days"),
        F.sum("ptp_flag").cast("bigint").alias("ptp_days"),
        F.sum("rpc_flag").cast("bigint").alias("rpc_days"),
        F.sum("total_duration").cast("bigint").alias("total_duration"),
        *(reasons if refusals else []),
    )


def approx_called_loans(calls: DataFrame, lg_entries: int = DEFAULT.approx_lg_entries) -> DataFrame:
    """Distinct loans reached per campaign and local day, from one sketch per group.

    A theta sketch of ``2 ** lg_entries`` entries is exact until it is full and
    has a relative error of about ``2 ** (-lg_entries / 2)`` beyond, so small
    groups are never estimates and the call log is read once.
    """
    c = calls.filter(F.col("loan_id").isNotNull() & F.col("campaign_id").isNotNull())
    sketch = F.theta_sketch_agg("loan_id", lg_entries)
    return c.groupBy("campaign_id", "call_date").agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("loans_called"))


# --------------------------------------------------------------------------- dial attempts


def parse_call_attempts_all(attempts: DataFrame) -> DataFrame:
    """Typed view of every dial-attempt row with ``_ok`` (request_data is a JSON object).

    ``_rd_digest`` and ``_md_digest`` are SHA-256 digests of the two JSON texts:
    with the campaign and timestamp they identify the raw row, so repeated rows
    can be dropped after parsing without shuffling the payloads.
    """
    staged = J.with_parsed(
        attempts, "campaign_id", "created_at", "request_data", "meta_data",
        _rd="request_data", _md="meta_data",
    )
    return staged.select(
        _digest("request_data").alias("_rd_digest"),
        _digest("meta_data").alias("_md_digest"),
        J.is_object("request_data", F.col("_rd")).alias("_ok"),
        "campaign_id",
        "created_at",
        "request_data",
        F.to_date("created_at").alias("attempt_date"),
        J.first_filled(J.get(F.col("_rd"), "$.loan_id"), J.get(F.col("_rd"), "$.loan_Id")).alias("loan_id"),
        J.get(F.col("_rd"), "$.contact_string").alias("phone"),
        F.array_size(J.get(F.col("_md"), "$.callRecordLogList", "array<variant>")).alias("attempts"),
    )


ATTEMPT_COLUMNS = ["campaign_id", "created_at", "attempt_date", "loan_id", "phone", "attempts"]
ATTEMPT_DIGESTS = ["_rd_digest", "_md_digest"]


def distinct_attempts(parsed: DataFrame) -> DataFrame:
    """One row per distinct readable row of :func:`parse_call_attempts_all`."""
    return parsed.filter("_ok").select(*ATTEMPT_COLUMNS, *ATTEMPT_DIGESTS).distinct().drop(*ATTEMPT_DIGESTS)


def parse_call_attempts(attempts: DataFrame, dedup: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed attempt rows (exact repeated input rows once) and the quarantined rows.

    Repeated input rows are dropped after parsing: parsed rows are distinct on
    their typed fields together with the digests of both JSON texts, which is
    the same as parsing the distinct input rows, while the shuffle carries
    digests instead of the payloads.
    """
    allrows = parse_call_attempts_all(attempts)
    bad = allrows.filter(~F.col("_ok")).select("campaign_id", "created_at", "request_data", "_md_digest")
    good = distinct_attempts(allrows) if dedup else allrows.filter("_ok").select(*ATTEMPT_COLUMNS)
    return good, (bad.distinct() if dedup else bad).drop("_md_digest").withColumn("reason", F.lit(BAD_REQUEST))


def ai_attempt_days(
    attempts: DataFrame, campaign: str = DEFAULT.campaign,
    offset_minutes: int = DEFAULT.local_offset_minutes,
) -> DataFrame:
    """Distinct local days with a bot attempt, per loan and month: the bot's population.

    ``attempts`` are parsed attempt rows; repeated rows change nothing because
    days are counted distinct (partially, before the shuffle).
    """
    a = attempts.filter(
        (F.lower("campaign_id") == campaign.lower()) & F.col("loan_id").isNotNull()
    ).select("loan_id", F.to_date(to_local("created_at", offset_minutes)).alias("day"))
    return a.groupBy("loan_id", month_start("day").alias("call_month")).agg(
        F.countDistinct("day").alias("attempt_days")
    )


# --------------------------------------------------------------------------- agency calls


def parse_agent_calls(calls: DataFrame) -> DataFrame:
    """Final delivery of each agency call with typed talk time and disposition facts.

    The latest start time wins, a missing start time counting as latest.
    """
    kept = latest_per_key(calls, ["shoot_id"], [F.col("call_start_time").desc_nulls_first()])
    return kept.select(
        "shoot_id",
        "loan_id",
        last_chars("customer_contact_number", 10).alias("phone"),
        "allocation_month",
        "call_start_time",
        F.to_date("call_start_time").alias("call_date"),
        "disposition",
        hms_seconds("total_talk_time_duration").cast("int").alias("talk_seconds"),
        F.when(F.col("disposition") == "rpc", 1).otherwise(0).alias("rpc"),
        F.when(F.lower("disposition").isin(*PTP_DISPOSITIONS), 1).otherwise(0).alias("ptp"),
    )


def manual_call_days(calls: DataFrame, answer_seconds: int = DEFAULT.answer_seconds) -> DataFrame:
    """Per loan and day: allocated, connected, answered, RPC, PTP and total talk seconds.

    ``calls`` come from :func:`parse_agent_calls`, so a re-delivered call counts
    once, on the day of its kept delivery.
    """
    c = calls.filter(F.col("loan_id").isNotNull() & F.col("call_start_time").isNotNull())
    return (
        c.groupBy("loan_id", "call_date")
        .agg(
            _flag(F.col("talk_seconds") > 0).alias("connected_flag"),
            _flag(F.col("talk_seconds") >= answer_seconds).alias("answered_flag"),
            F.max("rpc").cast("int").alias("rpc_flag"),
            F.max("ptp").cast("int").alias("ptp_flag"),
            F.sum("talk_seconds").cast("bigint").alias("total_talk_seconds"),
        )
        .select(
            "loan_id", "call_date", month_start("call_date").alias("call_month"),
            F.lit(1).alias("allocated_flag"), "connected_flag", "answered_flag", "rpc_flag",
            "ptp_flag", "total_talk_seconds",
        )
    )


def manual_monthly_call_metrics(days: DataFrame) -> DataFrame:
    """Roll agency call days up to loan and month."""
    return days.groupBy("loan_id", "call_month").agg(
        F.sum("allocated_flag").cast("bigint").alias("allocated_days"),
        F.sum("connected_flag").cast("bigint").alias("connected_days"),
        F.sum("answered_flag").cast("bigint").alias("answered_days"),
        F.sum("rpc_flag").cast("bigint").alias("rpc_days"),
        F.sum("ptp_flag").cast("bigint").alias("ptp_days"),
        F.sum("total_talk_seconds").cast("bigint").alias("total_talk_seconds"),
    )


def campaign_population(calls: DataFrame, month=DEFAULT.campaign_month) -> DataFrame:
    """Loans on the agency calling list of ``month``, so loans never reached still appear."""
    return (
        calls.filter((F.col("allocation_month") == F.lit(month)) & F.col("loan_id").isNotNull())
        .select("loan_id")
        .distinct()
        .withColumn("campaign_month", F.lit(month))
    )
