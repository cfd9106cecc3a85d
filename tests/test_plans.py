"""Physical plans stay JVM-side, never pair all rows, and push filters into the scans."""

import pytest

from dunlin.plans import jobs

ALL = [n for n in jobs.__all__ if n not in {
    "ingest_loan_days", "merge_late_snapshot_rows", "current_loan_master", "ingest_payments",
    "stream_voice_call_days", "stream_attempt_days",
}]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ALL)
def test_no_python_nodes_and_no_pairing_joins(spark, sf0001, name):
    p = plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, f"{name} plans {bad}"


@pytest.mark.parametrize("name,scan_filter", [
    ("primary_pool", "event_date"),
    ("campaign_population", "allocation_month"),
    ("current_instalments", "due_date"),
    ("carry_month_start", "event_date"),
])
def test_filters_reach_the_scan(spark, sf0001, name, scan_filter):
    p = plan(getattr(jobs, name)(spark, sf0001))
    pushed = [line for line in p.splitlines() if "PushedFilters" in line]
    assert any(scan_filter in line for line in pushed), p


def test_scans_read_only_needed_columns(spark, sf0001):
    p = plan(jobs.payment_modes(spark, sf0001))
    schema = [line for line in p.splitlines() if "ReadSchema" in line][0]
    assert "amount" not in schema and "mode_of_payment" in schema


@pytest.mark.parametrize("name", ["ai_call_days", "funnel_attempts", "ai_attempt_days"])
def test_json_is_parsed_once_per_row_and_never_inside_a_filter(spark, sf0001, name):
    p = plan(getattr(jobs, name)(spark, sf0001))
    lines = p.splitlines()
    assert not any("Filter" in line and "parseJson" in line for line in lines), p
    parses = [line for line in lines if "parseJson" in line]
    assert parses and all("Generate" in line for line in parses), p


def test_top_one_is_limited_before_the_shuffle(spark, sf0001):
    p = plan(jobs.month_end_balance(spark, sf0001))
    assert "WindowGroupLimit" in p


def test_loan_status_sorts_dealt_out_rows_and_sends_no_loan_table_to_every_task(spark, sf0001):
    p = plan(jobs.classify_loan_status(spark, sf0001))
    assert "BroadcastHashJoin" not in p, p
    # Below the lowest exchange of each branch there is only the scan.
    lines = p.splitlines()
    for at in (i for i, line in enumerate(lines) if "FileScan" in line):
        exchange = max(i for i in range(at) if "Exchange" in lines[i])
        assert not any("Sort" in line for line in lines[exchange + 1 : at]), p


def test_approximate_distinct_loans_are_exact_while_the_sketch_has_room(spark, sf001):
    from pyspark.sql import functions as F
    from dunlin.operators import calls as C
    calls = jobs.parse_voice_calls(spark, sf001)
    exact = calls.filter(F.col("loan_id").isNotNull() & F.col("campaign_id").isNotNull()).groupBy("campaign_id", "call_date").agg(
        F.countDistinct("loan_id").cast("bigint").alias("loans_called"))
    assert C.approx_called_loans(calls).exceptAll(exact).count() == 0
    assert exact.exceptAll(C.approx_called_loans(calls)).count() == 0
    assert plan(jobs.approx_called_loans(spark, sf001)).count("Scan parquet") == 1


def test_approximate_distinct_loans_stay_close_beyond_it(spark):
    from dunlin.operators import calls as C
    many = spark.range(50_000).selectExpr("cast(id AS string) loan_id", "'c' campaign_id", "DATE'2026-01-01' call_date")
    assert abs(C.approx_called_loans(many).first().loans_called - 50_000) < 2_500


def test_combined_attribution_can_be_written(spark, sf0001, tmp_path):
    jobs.combined_attribution(spark, sf0001).write.parquet(str(tmp_path / "t"))


def test_enrichment_sends_no_charges_or_payments_to_every_task(spark):
    from dunlin.operators import pool as PL
    loans = spark.range(3).selectExpr("concat('L', id) loan_id", "DATE'2026-03-02' + int(id) day")
    charges = loans.selectExpr(
        "loan_id", "day event_date", "5 total_charges_till_date", "1 total_charges_received_till_date",
        "4 total_charges_due_till_date", "1 total_charges_received_monthly",
    )
    payments = loans.selectExpr("loan_id", "day transaction_date", "7 amount", "'PRESENT' mode_of_payment")
    enriched = PL.daily_enrichment(loans, charges, payments)
    assert "BroadcastHashJoin" not in plan(enriched), plan(enriched)
    assert enriched.select("total_charges_due_till_date", "last_payment_amount", "last_payment_mode").collect() == [(4, 7, "NACH")] * 3
