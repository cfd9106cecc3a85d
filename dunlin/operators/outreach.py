"""Who was contacted, how and how often: all channels together, per borrower rather than per loan."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.config import DEFAULT
from dunlin.functions.dates import month_start
from dunlin.functions.text import last_chars
from dunlin.operators.funnel import latest_segments

PHONE = r"^[0-9]{10}$"


def channel_funnel(
    attempt_days: DataFrame, bot: DataFrame, agency: DataFrame, visits: DataFrame, segments: DataFrame, resolution: DataFrame
) -> DataFrame:
    """Loan-months tried, answered, reached, promised and paid, per month, risk segment and channel.

    The bot's loan-months are those with a dial attempt or a call.  Field visits
    have no call outcomes, so those counts are NULL.  Each loan-month has the
    latest segment of its month.
    """
    counts = ["answered_days", "rpc_days", "ptp_days"]

    def tried(rows: DataFrame, month: str, channel: str) -> DataFrame:
        had = (F.col(c) if c in rows.columns else F.lit(None).cast("bigint") for c in counts)
        return rows.select("loan_id", F.col(month).alias("month"), F.lit(channel).alias("channel"), *(h.alias(c) for h, c in zip(had, counts, strict=True)))

    no_calls = attempt_days.select("loan_id", "call_month", *(F.lit(0).cast("bigint").alias(c) for c in counts))
    by_bot = no_calls.unionByName(bot.select("loan_id", "call_month", *counts)).groupBy("loan_id", "call_month").agg(*(F.max(c).alias(c) for c in counts))
    every = tried(by_bot, "call_month", "ai").unionByName(tried(agency, "call_month", "manual")).unionByName(tried(visits, "visit_month", "field"))

    named = latest_segments(segments).select("loan_id", month_start("etl_date").alias("month"), F.lower(F.trim("new_segments")).alias("segment"))
    paid = resolution.where("resolution = 'paid'").select("loan_id", F.col("due_month").alias("month"), F.lit(1).alias("paid"))
    every = every.join(named, ["loan_id", "month"], "left").join(paid, ["loan_id", "month"], "left")

    def having(column: str) -> Column:
        return F.sum((F.col(column) > 0).cast("int")).cast("bigint")

    return every.groupBy("month", "segment", "channel").agg(
        F.count(F.lit(1)).alias("loans_tried"), having("answered_days").alias("loans_answered"),
        having("rpc_days").alias("loans_rpc"), having("ptp_days").alias("loans_promised"), F.count("paid").alias("loans_paid"),
    )


def contact_breaches(
    bot_calls: DataFrame, agency_calls: DataFrame, from_time: dt.time = DEFAULT.calls_from, to_time: dt.time = DEFAULT.calls_to,
    max_calls: int = DEFAULT.max_daily_calls,
) -> DataFrame:
    """Loan-days with a call before ``from_time`` or from ``to_time`` on, or with more than ``max_calls`` calls of all channels.

    Both inputs hold each call once, in local time.  Calls are added up per loan
    and day before the shuffle, so a loan that is redialled all day stays small.
    """
    calls = bot_calls.select("loan_id", F.col("call_time").alias("at"), F.lit(1).alias("ai")).unionByName(
        agency_calls.select("loan_id", F.col("call_start_time").alias("at"), F.lit(0).alias("ai"))
    ).where("loan_id IS NOT NULL AND at IS NOT NULL")
    second = F.hour("at") * 3600 + F.minute("at") * 60 + F.second("at")
    start, end = (t.hour * 3600 + t.minute * 60 + t.second for t in (from_time, to_time))
    days = calls.groupBy("loan_id", F.to_date("at").alias("call_date")).agg(
        F.sum("ai").alias("ai_calls"), F.sum(1 - F.col("ai")).alias("manual_calls"),
        F.count(F.when((second < start) | (second >= end), 1)).alias("calls_outside"),
        F.min("at").alias("first_call"), F.max("at").alias("last_call"),
    )
    return days.where((F.col("calls_outside") > 0) | (F.col("ai_calls") + F.col("manual_calls") > max_calls))


def _links_mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 30)))).first())


def connected_groups(links: DataFrame) -> DataFrame:
    """``(member, group_id)`` for every id in ``links`` (columns ``a``, ``b``); a group is named by its smallest id.

    Every round ties each id to the smallest one around it, first from above and
    then from below, which shortens even long chains to a few rounds.  Rounds are
    checkpointed, so a lost executor costs one round at most.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    mark = _links_mark(links)
    while mark[0]:
        around = links.unionAll(links.select("b", "a"))
        lowest = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        above = around.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(lowest)
        links = below.where("a != b").distinct().checkpoint()
        before, mark = mark, _links_mark(links)
        if mark == before:
            break
    return links.unionAll(links.select("b", "b").distinct()).toDF("member", "group_id")


def borrower_groups(*phones: DataFrame) -> DataFrame:
    """Loans that share a phone, directly or through other loans, with the group's smallest loan id and its size.

    Each of ``phones`` has ``loan_id`` and ``phone``.  Only a number's last ten
    digits count, and anything else is no phone; a loan without one, or whose
    phone no other loan has, is a group of its own.
    """
    pairs = reduce(DataFrame.unionByName, (p.select("loan_id", last_chars("phone").alias("phone")) for p in phones))
    pairs = pairs.where("loan_id != ''").select("loan_id", F.when(F.col("phone").rlike(PHONE), F.col("phone")).alias("phone")).distinct().checkpoint()
    # Tying each loan to the smallest one with its phone links them all, without pairing them up.
    first = pairs.where("phone IS NOT NULL").groupBy("phone").agg(F.min("loan_id").alias("b"))
    groups = connected_groups(pairs.join(first, "phone").select(F.col("loan_id").alias("a"), "b"))
    named = pairs.select("loan_id").distinct().join(groups, F.col("loan_id") == F.col("member"), "left")
    named = named.select("loan_id", F.coalesce("group_id", "loan_id").alias("group_id"))
    return named.join(named.groupBy("group_id").agg(F.count(F.lit(1)).alias("loans_in_group")), "group_id").select("loan_id", "group_id", "loans_in_group")
