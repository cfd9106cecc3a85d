"""Contact limits and borrower groups, on small cases and against a plain union of all loans."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from dunlin.operators import outreach as O
from dunlin.operators import reports as R
from dunlin.operators.calls import parse_call_attempts, parse_voice_calls
from dunlin.plans import jobs
from dunlin.sources.tables import Tables


def grouped(pairs):
    """Group id and size of each loan, merging the loans of one phone at a time."""
    group = {loan: {loan} for loan, _ in pairs}
    by_phone = {}
    for loan, phone in pairs:
        if phone and len(phone) >= 10 and all("0" <= c <= "9" for c in phone[-10:]):
            other = group[by_phone.setdefault(phone[-10:], loan)]
            if other is not group[loan]:
                small, large = sorted((other, group[loan]), key=len)
                large |= small
                for member in small:
                    group[member] = large
    return {loan: (min(members), len(members)) for loan, members in group.items()}


def test_groups_of_chains_prefixes_and_shared_numbers(spark):
    rng = random.Random(4)
    pairs = [(f"c{i:03}", f"+91{p:010}") for i in range(60) for p in (i, i + 1)]  # one long chain
    pairs += [(f"h{i}", "9199999999999") for i in range(200)] + [("alone", None), ("short", "123"), ("words", "phone number"), ("arabic", "٠١٢٣٤٥٦٧٨٩")]
    pairs += [(f"r{rng.randrange(300)}", f"{10**9 + rng.randrange(250)}") for _ in range(300)]
    frame = spark.createDataFrame([*pairs, (None, pairs[0][1]), ("", pairs[0][1])], "loan_id string, phone string").repartition(4)
    found = O.borrower_groups(frame, frame.limit(20))
    assert {r.loan_id: (r.group_id, r.loans_in_group) for r in found.collect()} == grouped(pairs)
    assert O.borrower_groups(frame.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_borrowers_of_whole_tables(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    t = Tables(spark, root)
    calls, _ = parse_voice_calls(t.voice_calls)
    attempts, _ = parse_call_attempts(t.call_attempts)
    sources = [t.loans.select("loan_id", "applicant_contact_number"), t.agent_calls.select("loan_id", "customer_contact_number"), calls.select("loan_id", "phone"), attempts.select("loan_id", "phone")]
    pairs = [tuple(r) for s in sources for r in s.distinct().collect() if r[0]]
    found = jobs.borrower_groups(spark, root).collect()
    assert {r.loan_id: (r.group_id, r.loans_in_group) for r in found} == grouped(pairs)
    assert len(found) == len({p[0] for p in pairs})


def test_calling_hours_and_daily_limit(spark):
    at = lambda h, m=0, s=0, d=1: dt.datetime(2024, 3, d, h, m, s)
    bot = [("early", at(7, 59, 59)), ("ok", at(8)), ("ok", at(18, 59, 59)), ("late", at(19)), ("many", at(9)), ("many", at(10)), ("three", at(9)), ("three", at(9)), (None, at(3)), ("untimed", None)]
    agency = [("many", at(11)), ("many", at(12)), ("three", at(12)), ("three", at(12, d=2))]
    found = O.contact_breaches(spark.createDataFrame(bot, "loan_id string, call_time timestamp_ntz"), spark.createDataFrame(agency, "loan_id string, call_start_time timestamp_ntz"))
    assert {r.loan_id: (r.ai_calls, r.manual_calls, r.calls_outside) for r in found.collect()} == {"early": (1, 0, 1), "late": (1, 0, 1), "many": (2, 2, 0)}


def test_no_count_of_the_funnel_exceeds_the_loans_tried(spark, sf001):
    found = jobs.channel_funnel(spark, sf001)
    assert found.where("greatest(loans_answered, loans_rpc, loans_promised, loans_paid) > loans_tried").count() == 0
    assert found.where("channel = 'field' AND loans_answered IS NOT NULL").count() == 0


def test_all_instalment_payments_are_collected_once(spark, sf001):
    merged = jobs.PM.merge_payments(Tables(spark, sf001).payments).where("transaction_date BETWEEN DATE'2026-01-01' AND DATE'2026-03-31'")
    assert jobs.collection_efficiency(spark, sf001).agg(F.sum("collected")).first()[0] == merged.agg(F.sum(R._instalment_paid())).first()[0]


def test_recoveries_build_up(spark, sf001):
    found = jobs.bounce_recovery(spark, sf001)
    assert found.where("NOT (recovered_7d <= recovered_15d AND recovered_15d <= recovered_30d AND recovered_30d <= bounced AND bounced <= presented)").count() == 0
    assert found.agg(F.sum("recovered_30d")).first()[0] > 0
