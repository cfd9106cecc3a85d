"""Ready-to-run jobs: each reads the feeds under a table root and returns one DataFrame.

``job(spark, root)`` runs with the default :class:`~dunlin.config.RunConfig`;
pass ``cfg`` to change the period, partner, campaign or thresholds.  Jobs that
publish tables write them under the session's shared checkpoint folder and
return the published table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.config import DEFAULT, RunConfig
from dunlin.operators import attribution as A
from dunlin.operators import call_lists as CL
from dunlin.operators import calls as C
from dunlin.operators import funnel as FN
from dunlin.operators import ledger as L
from dunlin.operators import outreach as O
from dunlin.operators import payments as PM
from dunlin.operators import pool as PL
from dunlin.operators import reports as R
from dunlin.operators import risk as RK
from dunlin.operators import snapshot as S
from dunlin.operators import targets as TG
from dunlin.plans import pipelines as P
from dunlin.plans import refresh as RF
from dunlin.sources import ingest as I
from dunlin.sources.schemas import LOAN_COLUMNS, SCHEMAS
from dunlin.sources.storage import job_folder
from dunlin.sources.tables import Tables, validate
from dunlin.streaming import call_days as ST
from dunlin.streaming import receipts as RC


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _days(spark: SparkSession, root: str) -> DataFrame:
    good, _ = S.clean_loan_days(_t(spark, root).loan_days)
    return good


def _voice(spark, root, cfg):
    calls, _ = C.parse_voice_calls(_t(spark, root).voice_calls, cfg.local_offset_minutes, cfg.answer_seconds)
    return calls


def _attempts(spark, root, dedup=True):
    parsed, _ = C.parse_call_attempts(_t(spark, root).call_attempts, dedup=dedup)
    return parsed


def _agent(spark, root):
    return C.parse_agent_calls(_t(spark, root).agent_calls)


# ---------------------------------------------------------------- ingestion and parsing


def ingest_loan_days(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Validated, de-duplicated daily snapshot published partitioned by ``event_date``."""
    out = job_folder(spark, "ingest_loan_days", cfg.tables_root)
    I.publish_loan_days(spark, _t(spark, root).loan_days, f"{out}/loan_days", f"{out}/quarantine")
    return I.read_loan_days(spark, f"{out}/loan_days")


def merge_late_snapshot_rows(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The published loan-day table after merging every daily delivery batch in order."""
    out = job_folder(spark, "merge_late_snapshot_rows", cfg.tables_root)
    I.merge_snapshot_batches(spark, _t(spark, root).loan_days, f"{out}/loan_days", f"{out}/quarantine")
    return I.read_loan_days(spark, f"{out}/loan_days")


def current_loan_master(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Current-state loan master, upserted from the versioned loan feed."""
    out = job_folder(spark, "current_loan_master", cfg.tables_root)
    I.upsert_loan_master(spark, _t(spark, root).loans, f"{out}/loans")
    return spark.read.schema(SCHEMAS["loans"]).parquet(f"{out}/loans").select(*LOAN_COLUMNS)


def ingest_payments(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Merged payment table keyed by transaction id."""
    out = job_folder(spark, "ingest_payments", cfg.tables_root)
    I.publish_payments(spark, _t(spark, root).payments, f"{out}/payments")
    return spark.read.parquet(f"{out}/payments")


def nightly_refresh(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Six published tables brought up to date with each delivery, and what was added, changed and removed."""
    return RF.refresh(_t(spark, root), job_folder(spark, "nightly_refresh", cfg.tables_root), cfg.delivery_cuts, cfg)


def parse_voice_calls(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Typed bot calls; log rows that cannot be read are kept in the job's quarantine with the reason."""
    out = job_folder(spark, "parse_voice_calls", cfg.tables_root)
    parsed = C.parse_voice_calls_all(_t(spark, root).voice_calls, cfg.local_offset_minutes, cfg.answer_seconds)
    kept = I.publish_parsed(spark, parsed, "metadata", C.BAD_METADATA, f"{out}/parsed", f"{out}/quarantine")
    return C.distinct_voice_calls(kept)


def parse_agent_calls(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return _agent(spark, root)


def parse_call_attempts(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Typed dial attempts; log rows that cannot be read are kept in the job's quarantine with the reason."""
    out = job_folder(spark, "parse_call_attempts", cfg.tables_root)
    parsed = C.parse_call_attempts_all(_t(spark, root).call_attempts)
    kept = I.publish_parsed(spark, parsed, "request_data", C.BAD_REQUEST, f"{out}/parsed", f"{out}/quarantine")
    return C.distinct_attempts(kept)


# ---------------------------------------------------------------- calls


def ai_attempt_days(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return C.ai_attempt_days(_attempts(spark, root, dedup=False), cfg.campaign, cfg.local_offset_minutes)


def ai_call_days(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return C.ai_call_days(_voice(spark, root, cfg), cfg.campaign)


def ai_monthly_call_metrics(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return C.ai_monthly_call_metrics(ai_call_days(spark, root, cfg))


def manual_call_days(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return C.manual_call_days(_agent(spark, root), cfg.answer_seconds)


def manual_monthly_call_metrics(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return C.manual_monthly_call_metrics(manual_call_days(spark, root, cfg))


def campaign_population(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return C.campaign_population(_t(spark, root).agent_calls, cfg.campaign_month)


def approx_called_loans(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Distinct counting ignores repeated calls, so the calls are not de-duplicated first."""
    calls = C.parse_voice_calls_all(_t(spark, root).voice_calls, cfg.local_offset_minutes, cfg.answer_seconds)
    return C.approx_called_loans(calls.filter("_ok"), cfg.approx_lg_entries)


def funnel_attempts(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return FN.funnel_attempts(_attempts(spark, root), _t(spark, root).segments, cfg.funnel_campaigns)


def funnel_connects(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    calls = C.parse_voice_calls_all(_t(spark, root).voice_calls, cfg.local_offset_minutes, cfg.answer_seconds)
    return FN.funnel_connects(calls, _t(spark, root).segments, cfg.funnel_campaigns)


def first_field_visit(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return FN.first_field_visit(_t(spark, root).field_allocations)


def calling_funnel(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = _t(spark, root)
    return P.calling_funnel(t.call_attempts, t.voice_calls, t.segments, t.schedule, cfg)


def stream_voice_call_days(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Run the bot call-day stream over the call log folder until caught up; return its table."""
    out = job_folder(spark, "stream_voice_call_days", cfg.tables_root)
    ST.run_voice_call_days(spark, root, f"{out}/sink", f"{out}/checkpoint", cfg.campaign)
    return ST.read_voice_call_days(spark, f"{out}/sink")


def stream_attempt_days(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Run the attempt-day stream over the attempt log folder until caught up; return its table."""
    out = job_folder(spark, "stream_attempt_days", cfg.tables_root)
    ST.run_attempt_days(spark, root, f"{out}/sink", f"{out}/checkpoint", cfg.campaign)
    return ST.read_attempt_days(spark, f"{out}/sink")


# ---------------------------------------------------------------- payments and attribution


def payment_modes(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return PM.payment_modes(_t(spark, root).payments)


def first_charge_payment(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return PM.first_charge_payment(_t(spark, root).payments)


def last_touch_ai(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return A.last_touch_ai(first_charge_payment(spark, root, cfg), ai_call_days(spark, root, cfg), cfg.lookback_days)


def last_touch_manual(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return A.last_touch_manual(
        first_charge_payment(spark, root, cfg), manual_call_days(spark, root, cfg), cfg.lookback_days
    )


def ai_channel_credit(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    credited = A.attribute_channel(last_touch_ai(spark, root, cfg), payment_modes(spark, root, cfg), "ai_call_date", "ai")
    return credited.select("loan_id", "payment_month", "payment_date", "mode_of_payment", "payment_attribution")


def arbitrate_channels(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = _t(spark, root)
    return P.arbitrated_payments(t.voice_calls, t.agent_calls, t.payments, cfg)


def ai_attribution(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = _t(spark, root)
    return P.ai_attribution(
        t.call_attempts, t.voice_calls, t.payments, t.charge_ledger, t.loans, _days(spark, root), cfg,
        cfg.attribution_months,
    )


def attribution_summary(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Monthly bot / no-one / overall totals over bot-attempted loan-months with a credit decision."""
    pop = ai_attempt_days(spark, root, cfg)
    credited = A.attribute_channel(last_touch_ai(spark, root, cfg), payment_modes(spark, root, cfg), "ai_call_date", "ai")
    rows = pop.join(credited.withColumnRenamed("payment_month", "call_month"), ["loan_id", "call_month"], "left")
    rows = rows.withColumn("payment_attribution", F.coalesce("payment_attribution", F.lit(A.NO_ONE)))
    s = A.attribution_summary(rows, "call_month")
    return s.select(
        "loan_id", "call_month", "payment_date", "charges_paid", "payment_attribution", "ai_charges_paid",
        "no_one_charges_paid", "total_charges_paid", "ai_loans", "no_one_loans", "total_loans",
    )


def finalize_attribution(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Every credited loan-month with its paid flag, credit overrides and loan bucket."""
    prior = S.prior_month_status(_days(spark, root)).withColumnRenamed("status_month", "payment_month")
    return A.finalize_attribution(arbitrate_channels(spark, root, cfg).join(prior, ["loan_id", "payment_month"], "left"))


def manual_attribution(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = _t(spark, root)
    return P.manual_attribution(t.agent_calls, t.payments, t.charge_ledger, _days(spark, root), cfg)


def combined_attribution(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = _t(spark, root)
    return P.combined_attribution(
        t.call_attempts, t.voice_calls, t.agent_calls, t.payments, t.charge_ledger, _days(spark, root), cfg,
        cfg.attribution_months,
    )


def promise_kept(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Each bot or agency promise-to-pay day with the first payment within the look-back days."""
    return A.promise_kept(
        ai_call_days(spark, root, cfg), manual_call_days(spark, root, cfg), _t(spark, root).payments, cfg.lookback_days
    )


def promise_kept_rate(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Share of promises kept per channel and month."""
    return A.promise_kept_rate(promise_kept(spark, root, cfg))


# ---------------------------------------------------------------- ledger


def reconcile_ledger(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return L.reconcile_ledger(_t(spark, root).charge_ledger)


def month_end_balance(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return L.month_end_balance(_t(spark, root).charge_ledger)


def daily_charges(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return L.daily_charges(_t(spark, root).charge_ledger)


def recovery_by_amount(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = _t(spark, root)
    return A.recovery_by_amount(L.reconcile_ledger(t.charge_ledger), t.schedule, PM.first_charge_payment(t.payments))


# ---------------------------------------------------------------- snapshot


def prior_month_status(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return S.prior_month_status(_days(spark, root))


def bucket_labels(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return S.bucket_labels(_t(spark, root).loan_days)


def carry_month_start(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return S.carry_month_start(_days(spark, root), cfg.window_start, cfg.window_end)


def bucket_distribution_daily(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return S.bucket_distribution_daily(_days(spark, root))


def roll_rate_matrix(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return S.roll_rate_matrix(_days(spark, root))


def lock_month_snapshot(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = _t(spark, root)
    return S.lock_month_snapshot(
        _days(spark, root), S.current_loans(t.loans), L.daily_charges(t.charge_ledger), cfg.lock_day, "month"
    )


def classify_loan_status(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return charges_snapshot(spark, root, cfg).select(
        "loan_id", "event_date", "bucket", "locked_status", "locked_pos", "locked_tos", "locked_charges_due",
        "months_since_closure", "derived_status",
    )


def charges_snapshot(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = _t(spark, root)
    return P.charges_snapshot(_days(spark, root), t.loans, t.charge_ledger, cfg)


# ---------------------------------------------------------------- schedule and call lists


def current_instalments(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return CL.current_instalments(_t(spark, root).schedule, cfg.as_of)


def hard_call_list(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = _t(spark, root)
    return P.call_list("hard", t.schedule, t.loans, _days(spark, root), t.charge_ledger, cfg)


def soft_call_list(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = _t(spark, root)
    return P.call_list("soft", t.schedule, t.loans, _days(spark, root), t.charge_ledger, cfg)


def live_call_list(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The hard call list with the payments that have come in since, so that nobody is called about money already paid.

    Payments are read as a stream until caught up; with ``cfg.tables_root`` the next run goes on from there.
    """
    out = job_folder(spark, "live_call_list", cfg.tables_root)
    RC.run_receipts(spark, root, f"{out}/sink", f"{out}/checkpoint")
    return CL.after_receipts(hard_call_list(spark, root, cfg), RC.read_receipts(spark, f"{out}/sink"), cfg.as_of)


def instalment_risk(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """How likely each loan is to miss its instalment of the month, so that reminders begin with the riskiest."""
    t = _t(spark, root)
    return RK.instalment_risk(t.schedule, t.loan_days, cfg.risk_month)


def monthly_resolution(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return CL.monthly_resolution(_t(spark, root).schedule)


# ---------------------------------------------------------------- targets


def pivot_checkpoints(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return TG.pivot_checkpoints(_t(spark, root).aop_targets)


def daily_targets(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT, view: str = "daily_targets") -> DataFrame:
    """Daily target curves, also published as the temporary view ``view`` for dashboards."""
    out = P.daily_targets(_t(spark, root).aop_targets, cfg)
    out.createOrReplaceTempView(view)
    return spark.table(view)


# ---------------------------------------------------------------- management reports


def charge_recovery_by_type(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Charges accrued, received, waived and due per partner, month and charge type."""
    t = _t(spark, root)
    return R.charge_recovery_by_type(t.charge_ledger, S.current_loans(t.loans))


def reconcile_charge_receipts(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Whether the charges paid agree with the charges booked, per loan and month."""
    t = _t(spark, root)
    return R.reconcile_charge_receipts(PM.merge_payments(t.payments), t.charge_ledger)


def refusal_reason_outcomes(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Reasons for refusing the bot, and how many of those borrowers paid charges afterwards."""
    return R.refusal_reason_outcomes(ai_call_days(spark, root, cfg), PM.merge_payments(_t(spark, root).payments))


def collector_productivity(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """What each calling agency was given, reached, was promised and brought in per month."""
    return R.collector_productivity(
        _agent(spark, root), _t(spark, root).agent_call_teams, last_touch_manual(spark, root, cfg),
        payment_modes(spark, root, cfg), prior_month_status(spark, root, cfg), cfg.answer_seconds,
    )


def daily_huddle(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Money in, month to date, loans reached and promises per partner and day."""
    t = _t(spark, root)
    # Loans are counted once a day, so calls logged twice need not be found first.
    bot = C.parse_voice_calls_all(t.voice_calls, cfg.local_offset_minutes, cfg.answer_seconds).filter("_ok")
    return R.daily_huddle(
        S.current_loans(t.loans), PM.merge_payments(t.payments), bot, _agent(spark, root),
        cfg.window_start, cfg.window_end, cfg.answer_seconds,
    )


def target_attainment(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Daily resolution and roll-back against the plan, per region and bucket."""
    t = _t(spark, root)
    targets = TG.interpolate_targets(TG.pivot_checkpoints(t.aop_targets_prior), cfg.first_attainment_month)
    return R.target_attainment(
        targets, _days(spark, root), S.current_loans(t.loans), CL.monthly_resolution(t.schedule), t.plan_buckets, t.plan_regions
    )


def vintage_delinquency(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Share of each month's new loans that is 30 or more days overdue, by months on book."""
    t = _t(spark, root)
    return R.vintage_delinquency(_days(spark, root), S.current_loans(t.loans), t.plan_buckets)


def collection_efficiency(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Share of the instalments due and overdue that was collected, per partner, month and opening bucket."""
    t = _t(spark, root)
    return R.collection_efficiency(
        t.schedule, PM.merge_payments(t.payments), S.current_loans(t.loans), _days(spark, root), *cfg.efficiency_months
    )


def bounce_recovery(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Bounced auto-debits per partner and month, and how soon those borrowers paid after all."""
    t = _t(spark, root)
    return R.bounce_recovery(PL.monthly_presentations(t.debit_presentations), PM.merge_payments(t.payments), S.current_loans(t.loans))


# ---------------------------------------------------------------- outreach


def channel_funnel(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Bot, agency and field work side by side, from loans tried to loans paid."""
    return O.channel_funnel(
        ai_attempt_days(spark, root, cfg), ai_monthly_call_metrics(spark, root, cfg), manual_monthly_call_metrics(spark, root, cfg),
        first_field_visit(spark, root, cfg), _t(spark, root).segments, monthly_resolution(spark, root, cfg),
    )


def contact_breaches(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Days on which a borrower was called outside permitted hours or too often."""
    return O.contact_breaches(_voice(spark, root, cfg), _agent(spark, root), cfg.calls_from, cfg.calls_to, cfg.max_daily_calls)


def borrower_groups(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Loans of one borrower, told by the phones they share."""
    t = _t(spark, root)
    calls = C.parse_voice_calls_all(t.voice_calls, cfg.local_offset_minutes, cfg.answer_seconds).filter("_ok")
    return O.borrower_groups(
        t.loans.withColumnRenamed("applicant_contact_number", "phone"), t.agent_calls.withColumnRenamed("customer_contact_number", "phone"),
        calls, _attempts(spark, root, dedup=False),
    )


# ---------------------------------------------------------------- pool and master table


def loan_terms(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return PL.loan_terms(_t(spark, root).loans)


def agent_assignment(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return PL.agent_assignment(_t(spark, root).field_allocations)


def applicant_profile(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return PL.applicant_profile(_t(spark, root).loans)


def debit_status(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return PL.debit_status(_t(spark, root).debit_presentations)


def primary_pool(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return PL.primary_pool(_days(spark, root), cfg.pool_start, cfg.own_partner, cfg.balance_threshold)


def secondary_pool(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Serviced loans on the pool day, excluding loans the snapshot shows as subrogated."""
    days = _days(spark, root)
    ids = days.filter(F.col("loan_status") == "Subrogated").select("loan_id").distinct()
    return PL.secondary_pool(days, None, ids, cfg.pool_start, cfg.own_partner, cfg.balance_threshold)


def pool_days(
    spark: SparkSession, root: str, cfg: RunConfig = DEFAULT, subrogation: DataFrame | None = None,
    liquidations: DataFrame | None = None,
) -> DataFrame:
    """The pool's loans on every reporting day; without a subrogation feed there is no subrogated pool."""
    t = _t(spark, root)
    days = _days(spark, root)
    report = PL.reporting_days(spark, cfg.master_as_of, days.select(F.col("event_date").alias("day")))
    return PL.pool_days(P.pools(days, cfg, subrogation, liquidations), PL.loan_terms(t.loans), t.loans, report, cfg.pool_start)


def daily_position(
    spark: SparkSession, root: str, cfg: RunConfig = DEFAULT, subrogation: DataFrame | None = None,
    liquidations: DataFrame | None = None,
) -> DataFrame:
    first, last = PL.report_period(cfg.master_as_of)
    days = _days(spark, root).filter(F.col("event_date").between(F.lit(first - dt.timedelta(days=1)), F.lit(last)))
    return PL.daily_position(
        pool_days(spark, root, cfg, subrogation, liquidations), days, subrogation, cfg.own_partner, liquidations
    )


def classify_roll_rate(
    spark: SparkSession, root: str, cfg: RunConfig = DEFAULT, subrogation: DataFrame | None = None,
    liquidations: DataFrame | None = None,
) -> DataFrame:
    return PL.classify_roll_rate(daily_position(spark, root, cfg, subrogation, liquidations), cfg.own_partner, cfg.roll_forward_partner)


def daily_enrichment(
    spark: SparkSession, root: str, cfg: RunConfig = DEFAULT, subrogation: DataFrame | None = None,
    liquidations: DataFrame | None = None,
) -> DataFrame:
    t = _t(spark, root)
    return PL.daily_enrichment(
        pool_days(spark, root, cfg, subrogation, liquidations), L.daily_charges(t.charge_ledger), PM.merge_payments(t.payments), cfg.pool_start
    )


def master_daily(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = _t(spark, root)
    return P.master_daily(
        spark, _days(spark, root), t.loans, t.charge_ledger, t.payments, t.field_allocations,
        t.debit_presentations, cfg,
    )


__all__ = sorted(
    n for n, f in list(globals().items())
    if not n.startswith("_") and callable(f) and getattr(f, "__module__", None) == __name__
)
