"""Refreshed tables equal a rebuild after every delivery, and the report says what changed."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from dunlin.config import DEFAULT
from dunlin.plans import jobs
from dunlin.plans import refresh as RF
from dunlin.sources.schemas import SCHEMAS
from dunlin.sources.storage import job_folder
from dunlin.sources.tables import Tables
from tests.helpers import rows
from tests.test_plans import plan


def compared(key, before, after):
    """Added, changed and removed keys of two lists of rows."""
    old, new = ({tuple(r[k] for k in key): r for r in part} for part in (before, after))
    assert len(new) == len(after), "a repeated key"
    return len(new.keys() - old.keys()), sum(new[k] != old[k] for k in new.keys() & old.keys()), len(old.keys() - new.keys())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_delivery_equals_a_rebuild(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip("no such tables next to the scale folders")
    out, feeds = job_folder(spark, "refresh-test"), Tables(spark, root)
    report = {(r.delivery, r.table_name): tuple(r)[2:] for r in RF.refresh(feeds, out, DEFAULT.delivery_cuts).collect()}
    assert len(report) == 4 * len(RF.TABLES)
    for name, table in RF.TABLES.items():
        before = []
        for delivery, until in enumerate([*DEFAULT.delivery_cuts, None], 1):
            feed = getattr(feeds, table.feed)
            after = table.build(feed if until is None else feed.filter(F.col(table.arrival) < F.lit(until)), DEFAULT).collect()
            assert report[delivery, name] == (len(after), *compared(table.key, before, after)), (name, delivery)
            before = after
        assert rows(RF.read_published(spark, out, name)) == rows(getattr(jobs, name)(spark, root))


def test_a_stopped_run_is_taken_up_and_a_repeated_one_changes_nothing(spark, sf0001, monkeypatch):
    cfg = replace(DEFAULT, tables_root=job_folder(spark, "restart-test"))
    whole, written = RF._refresh_table, []

    def stop_in_second_delivery(*args):
        if len(written) >= len(RF.TABLES) + 2:
            raise InterruptedError
        written.append(args[2:4])
        return whole(*args)

    monkeypatch.setattr(RF, "_refresh_table", stop_in_second_delivery)
    with pytest.raises(InterruptedError):
        jobs.nightly_refresh(spark, sf0001, cfg)
    monkeypatch.setattr(RF, "_refresh_table", whole)
    resumed = rows(jobs.nightly_refresh(spark, sf0001, cfg))
    assert resumed == rows(jobs.nightly_refresh(spark, sf0001))
    monkeypatch.setattr(RF, "_refresh_table", None)
    assert rows(jobs.nightly_refresh(spark, sf0001, cfg)) == resumed


def test_a_delivery_is_worked_in_without_joining_the_whole_feed(spark, sf0001, monkeypatch):
    name, first, second = "ingest_loan_days", *DEFAULT.delivery_cuts[:2]
    table, plans = RF.TABLES[name], []

    def build(df, cfg):
        plans.append(plan(df))
        return table.build(df, cfg)

    monkeypatch.setitem(RF.TABLES, name, replace(table, build=build))
    out, feeds = job_folder(spark, "touched-test"), Tables(spark, sf0001)
    RF._refresh_table(feeds, out, name, 1, None, first, DEFAULT)
    RF._refresh_table(feeds, out, name, 2, first, second, DEFAULT)
    assert len(plans) == 2 and "Join" not in plans[1], plans[1]


def test_rows_are_counted_as_they_are_written(spark, sf0001, monkeypatch):
    out, feeds = job_folder(spark, "counted-test"), Tables(spark, sf0001)
    monkeypatch.setattr(type(spark.range(0)), "count", None)  # this would read a table again
    report = RF.refresh(feeds, out, [DEFAULT.delivery_cuts[0], dt.date(2200, 1, 1)]).collect()  # nothing comes in the last delivery
    counts = {(r.delivery, r.table_name): r.row_count for r in report}
    for name in RF.TABLES:
        assert counts[3, name] == counts[2, name] == len(RF.read_published(spark, out, name).collect())
    assert {tuple(r)[3:] for r in report if r.delivery == 3} == {(0, 0, 0)}


def test_feeds_without_rows_give_empty_tables(spark, tmp_path):
    for name in {t.feed for t in RF.TABLES.values()}:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    report = RF.refresh(Tables(spark, str(tmp_path)), job_folder(spark, "empty-test"), DEFAULT.delivery_cuts).collect()
    assert len(report) == 4 * len(RF.TABLES) and {tuple(r)[2:] for r in report} == {(0, 0, 0, 0)}


def test_a_run_looks_up_what_its_deliveries_touch_once_per_feed(spark, sf0001, monkeypatch):
    frame, scans = type(spark.range(0)), []
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: (scans.extend(f for f in SCHEMAS if f"{f}.parquet" in plan(df)), collect(df))[1])
    RF.refresh(Tables(spark, sf0001), job_folder(spark, "touched-once-test"), DEFAULT.delivery_cuts)
    assert sorted(scans) == ["charge_ledger", "loan_days", "voice_calls"]


def test_touched_days_of_rows_without_a_day_or_an_arrival_time(spark, tmp_path):
    cuts = [dt.date(2024, 3, 5), dt.date(2024, 3, 6)]
    came = [(1, dt.datetime(2024, 3, 4, 23)), (2, dt.datetime(2024, 3, 5)), (None, dt.datetime(2024, 3, 5, 9)), (3, dt.datetime(2024, 3, 6)), (4, None)]
    rows_ = [{"loan_id": "L1", "event_date": day and dt.date(2024, 3, day), "loaded_at": at} for day, at in came]
    spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS["loan_days"].names) for r in rows_], SCHEMAS["loan_days"]).write.parquet(f"{tmp_path}/loan_days.parquet")
    found = RF._touched_parts(Tables(spark, str(tmp_path)), "loan_days", cuts, DEFAULT)
    days = [{None, dt.date(2024, 3, 2)}, {dt.date(2024, 3, 3), dt.date(2024, 3, 4)}]
    assert [{name: set(parts) for name, parts in delivery.items()} for delivery in found] == [
        dict.fromkeys(("ingest_loan_days", "bucket_distribution_daily"), of) for of in days
    ]
