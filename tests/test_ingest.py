"""Published tables: quarantine, order independence, idempotent reruns and batch merges."""

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from dunlin.config import RunConfig
from dunlin.operators.snapshot import clean_loan_days
from dunlin.plans import jobs
from dunlin.sources import ingest as I
from dunlin.sources.schemas import SCHEMAS
from dunlin.sources.storage import checkpoint_root
from tests.helpers import rows
from tests.test_plans import plan

D = dt.date
TS = dt.datetime


def _row(loan, day, dpd, loaded, status="Active"):
    return (loan, day, "PartnerX", None, status, "Current", dpd, "ST", "N", "N", Decimal(100), Decimal(200), None, 0, None, None, loaded)


def _snapshot(spark):
    data = [
        _row("L1", D(2024, 3, 1), "Current", TS(2024, 3, 2, 1)),
        _row("L1", D(2024, 3, 1), "1 to 29", TS(2024, 3, 5, 1)),
        _row("L1", D(2024, 3, 1), "1 to 29", TS(2024, 3, 5, 1)),
        _row("L1", D(2024, 3, 2), "Current", TS(2024, 3, 3, 1)),
        _row("L1", D(2024, 3, 3), "Current", TS(2024, 3, 2, 1)),
        _row("  ", D(2024, 3, 2), "Current", TS(2024, 3, 3, 1)),
        _row("L2", D(2024, 3, 2), "Current", TS(2024, 3, 3, 1)),
        _row("L2", D(2024, 3, 2), "30 to 59", TS(2024, 3, 3, 1)),
        _row("L2", D(2024, 3, 3), None, TS(2024, 3, 20, 1)),
        _row("L2", D(2024, 3, 3), "Current", TS(2024, 3, 4, 1)),
    ]
    return spark.createDataFrame(data, SCHEMAS["loan_days"])


def _folder(spark):
    return f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"


def test_clean_snapshot_quarantines_with_reasons(spark):
    good, bad = clean_loan_days(_snapshot(spark))
    assert sorted(r.reason for r in bad.collect()) == ["empty loan_id", "loaded before its event date"]
    got = {(r.loan_id, r.event_date): r.current_dpd for r in good.collect()}
    assert got == {("L1", D(2024, 3, 1)): "1 to 29", ("L1", D(2024, 3, 2)): "Current",
                   ("L2", D(2024, 3, 2)): "30 to 59", ("L2", D(2024, 3, 3)): None}


def test_clean_snapshot_ignores_row_order_and_partitioning(spark):
    a, _ = clean_loan_days(_snapshot(spark))
    b, _ = clean_loan_days(_snapshot(spark).orderBy(F.rand(7)).repartition(5))
    assert rows(a) == rows(b)


def test_publish_is_partitioned_and_idempotent(spark):
    out = _folder(spark)
    I.publish_loan_days(spark, _snapshot(spark), f"{out}/t", f"{out}/q")
    first = rows(I.read_loan_days(spark, f"{out}/t"))
    I.publish_loan_days(spark, _snapshot(spark), f"{out}/t", f"{out}/q")
    assert rows(I.read_loan_days(spark, f"{out}/t")) == first
    assert spark.read.parquet(f"{out}/t").inputFiles()[0].split("/")[-2].startswith("event_date=")
    assert spark.read.parquet(f"{out}/q").count() == 2


def test_batch_merge_equals_rebuild_and_replays_change_nothing(spark):
    src = _snapshot(spark)
    rebuilt, _ = clean_loan_days(src)
    out = _folder(spark)
    for _ in range(2):
        assert I.merge_snapshot_batches(spark, src, f"{out}/t", f"{out}/q") == 5
        assert rows(I.read_loan_days(spark, f"{out}/t")) == rows(rebuilt)
        assert spark.read.parquet(f"{out}/q").count() == 2


def test_a_day_that_every_delivery_touches_is_written_a_few_times_only(spark, monkeypatch):
    loads = [TS(2024, 3, 2, 1) + dt.timedelta(days=n) for n in range(9)]
    src = spark.createDataFrame([_row(f"L{n % 4}", D(2024, 3, 1), str(n), at) for n, at in enumerate(loads)], SCHEMAS["loan_days"])
    monkeypatch.setattr(I, "MERGED_AT_ONCE", 3, raising=False)
    written, write = [], I._Replacement.write
    monkeypatch.setattr(I._Replacement, "write", lambda new, df: (written.append(df), write(new, df)))
    out = _folder(spark)
    assert I.merge_snapshot_batches(spark, src, f"{out}/t", f"{out}/q") == 9
    assert {r.loan_id: r.current_dpd for r in I.read_loan_days(spark, f"{out}/t").collect()} == {"L0": "8", "L1": "5", "L2": "6", "L3": "7"}
    assert len(written) == 1


def test_a_merge_moves_each_row_once_however_many_deliveries_there_are(spark, monkeypatch):
    loads = [TS(2024, 3, 9, 1) + dt.timedelta(days=n // 2) for n in range(40)]
    data = [_row(f"L{n % 6}", D(2024, 3, 1 + n % 4) if n % 7 else None, str(n), at) for n, at in enumerate(loads)]
    src = spark.createDataFrame([*data, *data[:9]], SCHEMAS["loan_days"])
    plans, write = [], I._Replacement.write
    monkeypatch.setattr(I._Replacement, "write", lambda new, df: (plans.append(plan(df)), write(new, df)))
    monkeypatch.setattr(I, "_by_day", None)
    out = _folder(spark)
    assert I.merge_snapshot_batches(spark, src, f"{out}/t", f"{out}/q") == 20
    assert len(plans) == 1 and plans[0].count("Exchange ") == 1, plans
    assert rows(I.read_loan_days(spark, f"{out}/t")) == rows(clean_loan_days(src)[0])


def test_a_delivery_that_comes_in_two_parts_is_merged_whole(spark):
    src = _snapshot(spark).withColumn("part", F.abs(F.xxhash64("loan_id", "event_date", "loaded_at")) % 2)
    rebuilt, _ = clean_loan_days(src.drop("part"))
    out = _folder(spark)
    I.merge_snapshot_batches(spark, src.filter("part = 0").drop("part"), f"{out}/t", f"{out}/q")
    I.merge_snapshot_batches(spark, src.filter("part = 1").drop("part"), f"{out}/t", f"{out}/q")
    assert rows(I.read_loan_days(spark, f"{out}/t")) == rows(rebuilt)


def test_rows_without_a_load_time_are_merged_too(spark):
    src = _snapshot(spark)
    src = src.unionByName(src.limit(1).withColumns({"loan_id": F.lit("UNDATED1"), "loaded_at": F.lit(None).cast("timestamp_ntz")}))
    rebuilt, _ = clean_loan_days(src)
    out = _folder(spark)
    I.merge_snapshot_batches(spark, src, f"{out}/t", f"{out}/q")
    assert rows(I.read_loan_days(spark, f"{out}/t")) == rows(rebuilt)


def test_batch_merge_in_other_boundaries_and_after_a_stop(spark):
    src = _snapshot(spark)
    rebuilt, _ = clean_loan_days(src)
    out = _folder(spark)
    late_first = src.filter(F.col("loaded_at") >= TS(2024, 3, 5))
    I.merge_snapshot_batch(spark, late_first, f"{out}/t", f"{out}/q", "late")
    I.merge_snapshot_batch(spark, src.filter(F.col("loaded_at") < TS(2024, 3, 5)), f"{out}/t", f"{out}/q", "early")
    I.merge_snapshot_batch(spark, late_first, f"{out}/t", f"{out}/q", "late-again")
    assert rows(I.read_loan_days(spark, f"{out}/t")) == rows(rebuilt)


def test_loan_master_upsert_is_order_free_and_idempotent(spark):
    base = [
        ("L1", TS(2024, 1, 1), "PartnerX", "PartnerX", "A", None, None, None, Decimal(10), 5, None, D(2023, 1, 1), None, 12, "Active", "m"),
        ("L1", TS(2024, 2, 1), "PartnerX", "PartnerX", "B", None, None, None, Decimal(11), 5, None, D(2023, 1, 1), None, 12, "Active", "m"),
        ("L2", TS(2024, 2, 1), "PartnerY", "PartnerY", "C", None, None, None, None, 5, None, D(2023, 1, 1), None, 12, "Closed", "m"),
    ]
    v = spark.createDataFrame(base, SCHEMAS["loans"])
    out = _folder(spark)
    I.upsert_loan_master(spark, v.filter(F.col("updated_at") > TS(2024, 1, 15)), f"{out}/m")
    I.upsert_loan_master(spark, v, f"{out}/m")
    I.upsert_loan_master(spark, v.orderBy(F.rand(3)), f"{out}/m")
    got = {r.loan_id: r.applicant_name for r in spark.read.parquet(f"{out}/m").collect()}
    assert got == {"L1": "B", "L2": "C"}


def test_payment_table_keeps_one_row_per_transaction(spark, sf0001):
    from dunlin.plans import jobs
    df = jobs.ingest_payments(spark, sf0001)
    assert df.count() == df.select("transaction_id").distinct().count()
    assert "source_feed" not in df.columns


def test_every_part_of_a_delivery_keeps_its_bad_rows(spark):
    src = _snapshot(spark)
    bad = F.trim("loan_id") == ""
    early = F.col("loaded_at") < F.col("event_date").cast("timestamp_ntz")
    out = _folder(spark)
    same_day = src.withColumn("loaded_at", F.when(bad, F.lit(TS(2024, 3, 2, 9))).otherwise(F.col("loaded_at")))
    for part in (same_day.filter(bad), same_day.filter(early), same_day.filter(bad)):
        I.merge_snapshot_batches(spark, part, f"{out}/t", f"{out}/q")
    kept = spark.read.parquet(f"{out}/q")
    assert sorted(r.reason for r in kept.collect()) == ["empty loan_id", "loaded before its event date"]
    assert kept.select("batch").distinct().count() == 1


def test_a_day_whose_new_rows_are_all_bad_leaves_a_rebuilt_table(spark):
    src = _snapshot(spark)
    out = _folder(spark)
    I.publish_loan_days(spark, src, f"{out}/t", f"{out}/q")
    day = F.col("event_date") == D(2024, 3, 3)
    worse = src.withColumn("loan_id", F.when(day, "").otherwise(F.col("loan_id")))
    I.publish_loan_days(spark, worse, f"{out}/t", f"{out}/q")
    assert rows(I.read_loan_days(spark, f"{out}/t")) == rows(clean_loan_days(worse)[0])


def test_a_run_that_stops_while_it_replaces_days_is_finished_by_the_next(spark, monkeypatch):
    src = _snapshot(spark)
    late = F.col("loaded_at") >= TS(2024, 3, 5)
    out = _folder(spark)
    I.merge_snapshot_batches(spark, src.filter(~late), f"{out}/t", f"{out}/q")
    before = rows(I.read_loan_days(spark, f"{out}/t"))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:  # stopped while merging: the table is as it was
        m.setattr(I._Replacement, "take_effect", stop)
        try:
            I.merge_snapshot_batches(spark, src.filter(late), f"{out}/t", f"{out}/q")
        except KeyboardInterrupt:
            pass
    assert rows(I.read_loan_days(spark, f"{out}/t")) == before
    assert I.finish_replacements(spark, f"{out}/t", "event_date") == 0

    with monkeypatch.context() as m:  # stopped once the new days were ready
        m.setattr(I, "_apply", stop)
        try:
            I.merge_snapshot_batches(spark, src.filter(late), f"{out}/t", f"{out}/q")
        except KeyboardInterrupt:
            pass
    assert [I.finish_replacements(spark, f"{out}/t", "event_date") for _ in range(2)] == [1, 0]
    assert rows(I.read_loan_days(spark, f"{out}/t")) == rows(clean_loan_days(src)[0])


def test_a_later_run_goes_on_from_the_published_master(spark, tmp_path):
    cfg = RunConfig(tables_root=f"{tmp_path}/tables")
    version = ("L1", TS(2024, 1, 1), "PartnerX", "PartnerX", "A", None, None, None, Decimal(10), 5, None, D(2023, 1, 1), None, 12, "Active", "m")
    for day, loan in enumerate(("L1", "L2")):
        spark.createDataFrame([(loan, *version[1:])], SCHEMAS["loans"]).write.parquet(f"{tmp_path}/{day}/loans.parquet")
        found = jobs.current_loan_master(spark, f"{tmp_path}/{day}", cfg)
    assert sorted(r.loan_id for r in found.collect()) == ["L1", "L2"]


def test_unreadable_log_rows_are_kept_with_their_reason(spark, tmp_path):
    at = TS(2024, 3, 1)
    cfg = RunConfig(tables_root=f"{tmp_path}/tables")
    spark.createDataFrame([(at, "text_evaluation", "{broken", None), (at, "text_evaluation", "{}", None)], SCHEMAS["voice_calls"]).write.parquet(f"{tmp_path}/voice_calls.parquet")
    spark.createDataFrame([("c", at, "[1]", None), ("c", at, "{}", None)], SCHEMAS["call_attempts"]).write.parquet(f"{tmp_path}/call_attempts.parquet")
    for job, raw, text in ((jobs.parse_voice_calls, "metadata", "{broken"), (jobs.parse_call_attempts, "request_data", "[1]")):
        assert job(spark, str(tmp_path), cfg).count() == 1
        [kept] = spark.read.parquet(f"{tmp_path}/tables/{job.__name__}/quarantine").collect()
        assert kept[raw] == text and raw in kept.reason
