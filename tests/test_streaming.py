"""The streaming call-day jobs end equal to their batch versions, through late rows and restarts."""

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from dunlin.operators import calls as C
from dunlin.operators.call_lists import after_receipts
from dunlin.sources.schemas import SCHEMAS
from dunlin.sources.storage import checkpoint_root
from dunlin.streaming import call_days as ST
from dunlin.streaming import receipts as RC
from tests.helpers import rows

TS = dt.datetime


def _md(loan, dur, campaign="chg_bot_c1"):
    return ('{"campaignId":"%s","callDuration":%s,"phone":"h","dynamicVariables":{"loan_id":"%s","loan_Id":"","phone":"9000000001"}}'
            % (campaign, dur, loan))


RI = '{"data":{"Payment Intent Classification":{"value":"yes"},"Right Party Contact":{"value":true}}}'


def _calls(spark):
    # Connected-call payloads are made up for the test.
    base = TS(2024, 3, 1, 10)
    data = []
    for i in range(12):
        t = base + dt.timedelta(hours=7 * i)
        data.append((t, "text_evaluation", _md("L1" if i % 3 else "L2", 5 + i), RI if i % 2 else None))
        if i % 4 == 0:
            data.append((t, "voice_analysis", _md("L1" if i % 3 else "L2", 5 + i), RI if i % 2 else None))
    data.append((base + dt.timedelta(hours=20), "voice_analysis", '{"broken', RI))
    return spark.createDataFrame(data, SCHEMAS["voice_calls"])


def _land(df, folder, parts):
    """Write ``df`` as several files in delivery order; the last part arrives late."""
    for i, cond in enumerate(parts):
        df.filter(cond).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_stage{i}")


def _copy_part(spark, folder, i, name, dest=None):
    src = spark.read.parquet(f"{folder}/_stage{i}")
    src.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_out{i}")
    p = spark.read.parquet(f"{folder}/_out{i}").inputFiles()[0]
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(p).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    target = jvm.org.apache.hadoop.fs.Path(f"{dest}/{name}_{folder.rsplit('/', 1)[-1]}_{i:03d}.parquet")
    fs.mkdirs(target.getParent())
    assert fs.rename(jvm.org.apache.hadoop.fs.Path(p), target)


def test_voice_call_days_stream_equals_batch_through_late_rows_and_restart(spark):
    root = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"
    calls = _calls(spark)
    mid = TS(2024, 3, 2, 12)
    parts = [F.col("created_at") < mid, F.col("created_at") >= mid, F.col("source_feed") == "voice_analysis"]
    _land(calls.filter(F.col("source_feed") == "text_evaluation"), f"{root}/stage_a", parts[:2])
    _land(calls.filter(F.col("source_feed") == "voice_analysis"), f"{root}/stage_b", parts[2:])
    src = f"{root}/src"
    _copy_part(spark, f"{root}/stage_a", 0, "voice_calls", src)
    ST.run_voice_call_days(spark, src, f"{root}/sink", f"{root}/ck")
    _copy_part(spark, f"{root}/stage_a", 1, "voice_calls", src)
    ST.run_voice_call_days(spark, src, f"{root}/sink", f"{root}/ck")
    _copy_part(spark, f"{root}/stage_b", 0, "voice_calls", src)
    ST.run_voice_call_days(spark, src, f"{root}/sink", f"{root}/ck")
    ST.run_voice_call_days(spark, src, f"{root}/sink", f"{root}/ck")
    got = ST.read_voice_call_days(spark, f"{root}/sink")
    good, _ = C.parse_voice_calls(calls)
    expected = C.ai_call_days(good)
    assert rows(got) == rows(expected)
    assert got.count() > 1


def test_attempt_days_stream_equals_batch(spark):
    root = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"
    base = TS(2024, 3, 1, 17)
    rows_by_hour = {5 * i: ("chg_bot_c1", base + dt.timedelta(hours=5 * i), '{"loan_id":"L%d","contact_string":"1"}' % (i % 3), None)
                    for i in range(20)}
    repeats = [rows_by_hour[h] for h in (0, 5, 10, 15)]
    late = {35, 40}
    deliveries = [
        [r for h, r in rows_by_hour.items() if h < 50 and h not in late] + repeats,
        [r for h, r in rows_by_hour.items() if 50 <= h < 70],
        [rows_by_hour[h] for h in sorted(late)] + repeats,
        [r for h, r in rows_by_hour.items() if h >= 70],
    ]
    src = f"{root}/src"
    for i, batch in enumerate(deliveries):
        spark.createDataFrame(batch, SCHEMAS["call_attempts"]).coalesce(1).write.parquet(f"{root}/stage/_stage{i}")
        _copy_part(spark, f"{root}/stage", i, "call_attempts", src)
        ST.run_attempt_days(spark, src, f"{root}/sink", f"{root}/ck")
    got = ST.read_attempt_days(spark, f"{root}/sink")
    a = spark.createDataFrame([r for b in deliveries for r in b], SCHEMAS["call_attempts"])
    good, _ = C.parse_call_attempts(a)
    assert rows(got) == rows(C.ai_attempt_days(good))


def test_stream_reads_a_table_written_as_a_folder(spark):
    root = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"
    attempts = spark.createDataFrame(
        [("chg_bot_c1", TS(2024, 3, d, 9), '{"loan_id":"L%d","contact_string":"1"}' % d, None) for d in range(1, 9)],
        SCHEMAS["call_attempts"],
    )
    attempts.repartition(3).write.parquet(f"{root}/src/call_attempts.parquet")
    ST.run_attempt_days(spark, f"{root}/src", f"{root}/sink", f"{root}/ck")
    good, _ = C.parse_call_attempts(attempts)
    assert rows(ST.read_attempt_days(spark, f"{root}/sink")) == rows(C.ai_attempt_days(good))


def test_receipts_stream_counts_each_payment_once_through_both_feeds_and_restarts(spark):
    root = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"
    day = dt.date(2026, 3, 20)

    def paid(transaction, loan, days, amount, feed):
        row = dict.fromkeys(SCHEMAS["payments"].names) | {
            "transaction_id": transaction, "loan_id": loan, "transaction_date": day + dt.timedelta(days=days),
            "amount": Decimal(amount), "source_feed": feed,
        }
        return tuple(row[c] for c in SCHEMAS["payments"].names)

    deliveries = [
        [paid("t1", "A", 0, 40, "payment_data_v2"), paid("t2", "B", -1, 500, "payment_data"), paid("t3", "A", 2, 60, "payment_data")],
        # The preferred feed brings t1 later, with another amount; t3 comes again; t4 is late.
        [paid("t1", "A", 0, 45, "payment_data"), paid("t3", "A", 2, 60, "payment_data"), paid("t4", "B", 1, 10, "payment_data_v2")],
    ]
    calls = spark.createDataFrame(
        [("A", Decimal(50), Decimal(5)), ("A", Decimal(50), Decimal(5)), ("B", Decimal(50), Decimal(5)), ("C", Decimal(50), Decimal(5))],
        "loan_id string, installment_amount decimal(18,2), charges_due decimal(18,2)",
    )
    for i, batch in enumerate(deliveries):
        spark.createDataFrame(batch, SCHEMAS["payments"]).coalesce(1).write.parquet(f"{root}/stage/_stage{i}")
        _copy_part(spark, f"{root}/stage", i, "payments", f"{root}/src")
        RC.run_receipts(spark, f"{root}/src", f"{root}/sink", f"{root}/ck")
    RC.run_receipts(spark, f"{root}/src", f"{root}/sink", f"{root}/ck")
    found = {r[0]: tuple(r)[1:] for r in after_receipts(calls, RC.read_receipts(spark, f"{root}/sink"), day).collect()}
    assert found == {
        "A": (105, 105, day + dt.timedelta(days=2), 0, False),
        "B": (55, 10, day + dt.timedelta(days=1), 45, True),
        "C": (55, 0, None, 55, True),
    }
