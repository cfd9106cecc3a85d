"""The nine collections pipelines, composed from the operators.

Each pipeline takes source DataFrames and parameters and returns one lazy
DataFrame; nothing is collected or cached, so Spark plans the whole job at
once and prunes columns and partitions back to the scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.config import DEFAULT, RunConfig
from dunlin.functions import buckets as B
from dunlin.functions.dates import months_crossed
from dunlin.operators import attribution as A
from dunlin.operators import call_lists as CL
from dunlin.operators import calls as C
from dunlin.operators import funnel as FN
from dunlin.operators import ledger as L
from dunlin.operators import payments as PM
from dunlin.operators import pool as PL
from dunlin.operators import snapshot as S
from dunlin.operators import targets as TG
from dunlin.operators.relational import latest_per_key, per_loan


def charges_snapshot(
    days: DataFrame, loans: DataFrame, ledger: DataFrame, cfg: RunConfig = DEFAULT,
    partner: str | None = None, lock_scope: str = "month",
) -> DataFrame:
    """Loan x day snapshot of one partner with charges, locked status, derived status and MOB.

    ``days`` is the cleaned snapshot.  The bucket is carried into the 1st of each
    month; status, balances and charges due are locked on the lock day.
    """
    partner = partner or cfg.own_partner
    d = days.filter(
        (F.col("partner_name") == partner) & F.col("event_date").between(F.lit(cfg.window_start), F.lit(cfg.window_end))
    )
    charges = L.daily_charges(
        ledger.filter(F.col("event_date").between(F.lit(cfg.window_start), F.lit(cfg.window_end)))
    )
    cur = S.current_loans(loans)
    # The carried bucket is computed on the daily rows that receive the locked
    # values, so the snapshot is read and de-duplicated once for them.
    daily = d.withColumn("bucket", S.carried_bucket())
    out = S.lock_month_snapshot(d, cur, charges, cfg.lock_day, lock_scope, daily=daily)
    out = S.classify_loan_status(out, "bucket", cfg.balance_threshold)
    ch = charges.drop("source_feed")
    out = out.join(per_loan(ch), ["loan_id", "event_date"], "left").join(
        per_loan(cur.select("loan_id", "applicant_name", "applicant_contact_number", "vehicle_make_model",
                            "loan_sanction_date", "maturity_date")),
        "loan_id", "left",
    )
    totals = [c for c in ch.columns if c.startswith("total_")]
    items = [c for c in ch.columns if c not in totals and c not in ("loan_id", "event_date")]
    return out.select(
        "loan_id", "event_date", "partner_name", "loan_status", "bucket", "allocation_dpd_bracket",
        "current_dpd", "roll_rate", "repo_status", "liquidation_status",
        F.col("principal_outstanding_amount").alias("pos"), F.col("total_outstanding_amount").alias("tos"),
        "historical_charges", "lock_month", "locked_status", "locked_pos", "locked_tos", "locked_charges_due",
        "months_since_closure", "derived_status", B.scenario("bucket").alias("scenario"),
        months_crossed("loan_sanction_date", "event_date").alias("mob"),
        "applicant_name", "applicant_contact_number", "vehicle_make_model", "loan_sanction_date", "maturity_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,2)").alias(c) for c in totals],
        *items,
    )


def _call_days_ai(voice_calls: DataFrame, cfg: RunConfig) -> DataFrame:
    calls, _ = C.parse_voice_calls(voice_calls, cfg.local_offset_minutes, cfg.answer_seconds)
    return C.ai_call_days(calls, cfg.campaign)


def _call_days_manual(agent_calls: DataFrame, cfg: RunConfig) -> DataFrame:
    return C.manual_call_days(C.parse_agent_calls(agent_calls), cfg.answer_seconds)


def _z(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0))


def _month_after(d: dt.date) -> dt.date:
    return (d.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def _timestamp(d: dt.date) -> F.Column:
    return F.lit(d.isoformat()).cast("timestamp_ntz")


def _within_months(months, cfg: RunConfig, attempts, voice_calls, payments, ledger, days):
    """Bound the dated inputs of a bot attribution run to call months ``months``.

    Dial attempts and bot calls are filtered on their UTC timestamps, widened
    by a day for the local-time shift and, for calls, by the look-back days;
    payments and ledger rows to the months; the snapshot to the months before,
    whose month-end status is the prior status.  ``None`` leaves them as they are.
    """
    if months is None:
        return attempts, voice_calls, payments, ledger, days
    first, last = months[0].replace(day=1), months[1].replace(day=1)
    after = _month_after(last)
    created = F.col("created_at")
    until = _timestamp(after + dt.timedelta(days=1))
    attempts = attempts.filter((created >= _timestamp(first - dt.timedelta(days=1))) & (created < until))
    calls_from = first - dt.timedelta(days=cfg.lookback_days + 2)
    voice_calls = voice_calls.filter((created >= _timestamp(calls_from)) & (created < until))
    def in_period(c: str) -> F.Column:
        return F.col(c).between(F.lit(first), F.lit(after - dt.timedelta(days=1)))

    payments, ledger = payments.filter(in_period("transaction_date")), ledger.filter(in_period("event_date"))
    prior_from = (first - dt.timedelta(days=1)).replace(day=1)
    days = days.filter(F.col("event_date").between(F.lit(prior_from), F.lit(last - dt.timedelta(days=1))))
    return attempts, voice_calls, payments, ledger, days


def _population_months(pop: DataFrame, months) -> DataFrame:
    if months is None:
        return pop
    first, last = months[0].replace(day=1), months[1].replace(day=1)
    return pop.filter(F.col("call_month").between(F.lit(first), F.lit(last)))


def ai_attribution(
    attempts: DataFrame, voice_calls: DataFrame, payments: DataFrame, ledger: DataFrame,
    loans: DataFrame, days: DataFrame, cfg: RunConfig = DEFAULT,
    months: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Per bot-attempted loan and month: call metrics, first charge payment, credit and recovery.

    ``months`` limits a run to those call months as in :func:`combined_attribution`.
    """
    attempts, voice_calls, payments, ledger, days = _within_months(
        months, cfg, attempts, voice_calls, payments, ledger, days
    )
    parsed, _ = C.parse_call_attempts(attempts, dedup=False)
    pop = _population_months(C.ai_attempt_days(parsed, cfg.campaign, cfg.local_offset_minutes), months)
    call_days = _call_days_ai(voice_calls, cfg)
    metrics = C.ai_monthly_call_metrics(call_days, refusals=True)
    fcp = PM.first_charge_payment(payments)
    credited = A.attribute_channel(
        A.last_touch_ai(fcp, call_days, cfg.lookback_days), PM.payment_modes(payments), "ai_call_date", "ai"
    ).withColumnRenamed("payment_month", "call_month")
    prior = S.prior_month_status(days).withColumnRenamed("status_month", "call_month")
    # Credit is settled on these few columns, and so are the month's totals, before the wide joins.
    decided = A.finalize_attribution(
        pop.join(credited, ["loan_id", "call_month"], "left").join(prior, ["loan_id", "call_month"], "left")
    )
    totals = A.monthly_totals(decided, "call_month")
    bal = L.month_end_balance(ledger).select(
        "loan_id", F.col("ledger_month").alias("call_month"), "total_charges_till_date", "total_charges_received_till_date"
    )
    loan = S.current_loans(loans).select(
        "loan_id", "emi_amount", "applicant_name", "applicant_contact_number", "emi_date", "first_emi_due_date",
        "loan_sanction_date", "maturity_date",
    )
    rows = (
        decided.join(metrics, ["loan_id", "call_month"], "left")
        .join(bal, ["loan_id", "call_month"], "left")
        .join(loan, "loan_id", "left")
    )
    charges_due = _z("total_charges_till_date") - _z("total_charges_received_till_date")
    rows = rows.withColumns({
        "total_due": (_z("emi_amount") + charges_due).cast("decimal(18,2)"),
        "total_received": (_z("emi_paid") + _z("charges_paid")).cast("decimal(18,2)"),
        "recovery_type": A.recovery_type(_z("emi_paid"), _z("charges_paid"), _z("emi_amount"), charges_due),
    })
    # One row per calendar month.
    return rows.join(F.broadcast(totals), "call_month", "left")


def manual_attribution(
    agent_calls: DataFrame, payments: DataFrame, ledger: DataFrame, days: DataFrame,
    cfg: RunConfig = DEFAULT,
) -> DataFrame:
    """Per listed loan and campaign month: agency call metrics, ledger position and credit."""
    month = cfg.campaign_month
    # One campaign month: payments and ledger rows of that month and the
    # snapshot of the month before (prior status) are all it reads.
    start = month.replace(day=1)
    month_end = _month_after(start) - dt.timedelta(days=1)
    payments = payments.filter(F.col("transaction_date").between(F.lit(start), F.lit(month_end)))
    ledger = ledger.filter(F.col("event_date").between(F.lit(start), F.lit(month_end)))
    prior_from = (start - dt.timedelta(days=1)).replace(day=1)
    days = days.filter(F.col("event_date").between(F.lit(prior_from), F.lit(start - dt.timedelta(days=1))))
    pop = C.campaign_population(agent_calls, month)
    call_days = _call_days_manual(agent_calls, cfg)
    metrics = C.manual_monthly_call_metrics(call_days).withColumnRenamed("call_month", "campaign_month")
    fcp = PM.first_charge_payment(payments).filter(F.col("payment_month") == F.lit(month))
    credited = A.attribute_channel(
        A.last_touch_manual(fcp, call_days, cfg.lookback_days), PM.payment_modes(payments), "manual_call_date", "manual"
    ).withColumnRenamed("payment_month", "campaign_month")
    led = L.reconcile_ledger(ledger).withColumnRenamed("ledger_month", "campaign_month")
    prior = S.prior_month_status(days).withColumnRenamed("status_month", "campaign_month")
    rows = (
        pop.join(metrics, ["loan_id", "campaign_month"], "left")
        .join(led, ["loan_id", "campaign_month"], "left")
        .join(credited, ["loan_id", "campaign_month"], "left")
        .join(prior, ["loan_id", "campaign_month"], "left")
    )
    return A.finalize_attribution(rows)


def arbitrated_payments(
    voice_calls: DataFrame, agent_calls: DataFrame, payments: DataFrame, cfg: RunConfig = DEFAULT
) -> DataFrame:
    fcp = PM.first_charge_payment(payments)
    ai = A.last_touch_ai(fcp, _call_days_ai(voice_calls, cfg), cfg.lookback_days)
    manual = A.last_touch_manual(fcp, _call_days_manual(agent_calls, cfg), cfg.lookback_days)
    return A.arbitrate_channels(ai, manual, PM.payment_modes(payments))


def combined_attribution(
    attempts: DataFrame, voice_calls: DataFrame, agent_calls: DataFrame, payments: DataFrame,
    ledger: DataFrame, days: DataFrame, cfg: RunConfig = DEFAULT,
    months: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Per bot-attempted loan and month, bot and agency compete for the charge payment.

    ``months`` (the first and last call month, any day within each) limits a
    run to those months.  Every dated input is then filtered with literal
    dates, widened by the look-back days, the local-time shift and the
    previous month that prior status reads, so the scans prune to the period
    and the rows equal the unbounded result for those months.  Agency calls
    are not bounded: their de-duplication must see every delivery.
    """
    attempts, voice_calls, payments, ledger, days = _within_months(
        months, cfg, attempts, voice_calls, payments, ledger, days
    )
    parsed, _ = C.parse_call_attempts(attempts, dedup=False)
    pop = _population_months(C.ai_attempt_days(parsed, cfg.campaign, cfg.local_offset_minutes), months)
    ai_m = C.ai_monthly_call_metrics(_call_days_ai(voice_calls, cfg)).select(
        "loan_id", "call_month", *[F.col(c).alias(f"ai_{c}") for c in
                                  ("call_days", "connected_days", "answered_days", "ptp_days", "rpc_days")],
        F.col("total_duration").alias("ai_month_duration"),
    )
    m_m = C.manual_monthly_call_metrics(_call_days_manual(agent_calls, cfg)).select(
        "loan_id", "call_month", *[F.col(c).alias(f"manual_{c}") for c in
                                  ("allocated_days", "connected_days", "answered_days", "ptp_days", "rpc_days")],
        F.col("total_talk_seconds").alias("manual_month_talk_seconds"),
    )
    arb = arbitrated_payments(voice_calls, agent_calls, payments, cfg).withColumnRenamed("payment_month", "call_month")
    led = L.reconcile_ledger(ledger).withColumnRenamed("ledger_month", "call_month")
    prior = S.prior_month_status(days).withColumnRenamed("status_month", "call_month")
    rows = (
        pop.join(ai_m, ["loan_id", "call_month"], "left")
        .join(m_m, ["loan_id", "call_month"], "left")
        .join(arb, ["loan_id", "call_month"], "left")
        .join(led, ["loan_id", "call_month"], "left")
        .join(prior, ["loan_id", "call_month"], "left")
    )
    return A.finalize_attribution(rows)


def daily_targets(targets: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Daily resolution and roll-back target curves per region and bucket, in sheet order."""
    return TG.interpolate_targets(TG.pivot_checkpoints(targets), cfg.first_target_month, ordered=True)


def call_list(
    rule: str, schedule: DataFrame, loans: DataFrame, days: DataFrame, ledger: DataFrame, cfg: RunConfig = DEFAULT
) -> DataFrame:
    """Soft or hard call list for ``cfg.as_of``."""
    return CL.call_list(
        CL.current_instalments(schedule, cfg.as_of), loans, days, L.reconcile_ledger(ledger), rule,
        cfg.as_of, cfg.own_partner, cfg.balance_threshold,
    )


def calling_funnel(
    attempts: DataFrame, voice_calls: DataFrame, segments: DataFrame, schedule: DataFrame, cfg: RunConfig = DEFAULT
) -> DataFrame:
    """Attempts, connects (through the phone pseudonyms) and monthly paid status."""
    parsed, _ = C.parse_call_attempts(attempts)
    fa = FN.funnel_attempts(parsed, segments, cfg.funnel_campaigns, attempt_clock="local", offset_minutes=cfg.local_offset_minutes)
    calls = C.parse_voice_calls_all(voice_calls, cfg.local_offset_minutes, cfg.answer_seconds)
    fc = FN.funnel_connects(calls, segments, cfg.funnel_campaigns)
    return FN.calling_funnel(fa, fc, FN.phone_pseudonyms(calls), CL.monthly_resolution(schedule))


def subrogated_in_period(days: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Loans the snapshot shows as ``Subrogated`` on some day from the pool start
    to the end of the reporting period, used to keep them out of the secondary
    pool when no subrogation feed is given.  A subrogated loan keeps that status,
    so the reporting period is enough and the read is pruned to it rather than
    scanning the whole history."""
    _, last = PL.report_period(cfg.master_as_of)
    return days.filter(
        F.col("event_date").between(F.lit(min(cfg.pool_start, last)), F.lit(last))
        & (F.col("loan_status") == "Subrogated")
    ).select("loan_id")


def pools(
    days: DataFrame, cfg: RunConfig = DEFAULT, subrogation: DataFrame | None = None,
    liquidations: DataFrame | None = None, subrogated_ids: DataFrame | None = None,
) -> DataFrame:
    """Primary, subrogated and secondary pools on the pool start day, one row per loan."""
    primary = PL.primary_pool(days, cfg.pool_start, cfg.own_partner, cfg.balance_threshold)
    if subrogation is not None:
        sub = PL.subrogated_pool(subrogation)
        ids = subrogation.select("loan_id") if subrogated_ids is None else subrogated_ids
    else:
        # Without a subrogation feed the subrogated pool is empty; Spark prunes the branch.
        sub = primary.filter(F.lit(False)).select(
            "loan_id", "pool_class", "loan_status", F.lit(None).cast("string").alias("partner_name"), "pos", "tos"
        )
        ids = subrogated_ids if subrogated_ids is not None else subrogated_in_period(days, cfg)
    secondary = PL.secondary_pool(days, liquidations, ids, cfg.pool_start, cfg.own_partner, cfg.balance_threshold)
    return PL.union_pools(primary, sub, secondary, cfg.own_partner)


def master_daily(
    spark, days: DataFrame, loans: DataFrame, ledger: DataFrame, payments: DataFrame,
    allocations: DataFrame, presentations: DataFrame, cfg: RunConfig = DEFAULT,
    subrogation: DataFrame | None = None, liquidations: DataFrame | None = None,
    excess: DataFrame | None = None, staff: DataFrame | None = None, legal: DataFrame | None = None,
    visits: DataFrame | None = None, partner_emi: DataFrame | None = None,
) -> DataFrame:
    """Daily master table of the pool: position, roll rate, labels, agent, applicant,
    charges, payments, excess balance and auto-debit status, one row per loan-day.

    ``visits`` adds each loan's latest field visit (see :func:`~dunlin.operators.pool.latest_visit`),
    and ``partner_emi`` the instalments that partners report, for loans without one
    (see :func:`~dunlin.operators.pool.loan_terms`).
    """
    first, last = PL.report_period(cfg.master_as_of)
    # The report covers one month: every dated input is bounded to it with
    # literals, so the scans prune to the period instead of reading history.
    period_days = days.filter(F.col("event_date").between(F.lit(first - dt.timedelta(days=1)), F.lit(last)))
    ledger = ledger.filter(F.col("event_date").between(F.lit(first), F.lit(last)))
    presentations = presentations.filter(
        F.col("emi_due_date").between(F.lit(first - dt.timedelta(days=31)), F.lit(last))
    )
    payments = payments.filter(F.col("transaction_date") <= F.lit(last))
    report = PL.reporting_days(spark, cfg.master_as_of, period_days.select(F.col("event_date").alias("day")))
    terms = PL.loan_terms(loans, partner_emi)
    p = pools(days, cfg, subrogation, liquidations)
    pd_ = PL.pool_days(p, terms, loans, report, cfg.pool_start)
    pos = PL.daily_position(pd_, period_days, subrogation, cfg.own_partner, liquidations)
    pos = PL.classify_roll_rate(pos, cfg.own_partner, cfg.roll_forward_partner)
    pos = pos.withColumn(
        "partner_name",
        F.when((F.col("pool") == "subrogated") & (F.col("partner_name") == cfg.subrogating_partner), "Subrogated")
        .otherwise(F.col("partner_name")),
    )
    agent = PL.agent_assignment(allocations, staff, visits)
    prof = PL.applicant_profile(loans).drop("partner_name", "loan_status")
    charges = PL.day_charges(L.daily_charges(ledger))
    paid = PL.latest_payment(PM.merge_payments(payments), cfg.pool_start)
    debit = latest_per_key(
        PL.debit_status(presentations), ["loan_id", "day"], [F.col("emi_due_date").desc()]
    ).select("loan_id", "day", "debit_status")
    # Enrichment is added to the positions directly, joins on (loan, day) first
    # and per-loan joins after, so the loan-day rows are shuffled once per key
    # instead of building the pool a second time and joining it back.
    by_day = [charges, debit] + ([PL.legal_stages(legal)] if legal is not None else [])
    by_loan = [paid, agent, prof] + ([PL.excess_balance(excess)] if excess is not None else [])
    out = pos
    for t in by_day:
        out = out.join(per_loan(t), ["loan_id", "day"], "left")
    for t in by_loan:
        out = out.join(per_loan(t), "loan_id", "left")
    enrichment = [c for t in (charges, paid) for c in t.columns if c not in ("loan_id", "day")]
    legal_cols = [c for c in by_day[2].columns if c not in ("loan_id", "day")] if legal is not None else []
    rest = [c for t in by_loan[1:] for c in t.columns if c != "loan_id"]
    return out.select(*pos.columns, *enrichment, *legal_cols, "debit_status", *rest)
