"""The month's collections pool and its daily master table.

The pool is fixed on the pool start day (the 2nd of the month): own-book
loans, the latest subrogation cohort and other partners' serviced loans.  Each
pool loan is expanded to the month's reporting days and enriched with its
position, roll rate, agent, applicant, charges, payments and auto-debit state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.config import DEFAULT
from dunlin.functions import buckets as B
from dunlin.functions.dates import month_start
from dunlin.functions.text import is_test_loan_id
from dunlin.operators.payments import normalized_mode
from dunlin.operators.relational import latest_per_key, per_loan

ELIGIBLE = "1.Eligible_Pool"
REPOSSESSED = "2.Repossessed"
LIQUIDATED = "3.Liquidated"

# Settlement-feed status that marks a serviced loan as liquidated.
SETTLED = "Payment Settled"
# Day-first date format of the settlement feed; accepts padded and unpadded forms.
SETTLEMENT_DATE_FORMAT = "d/M/yyyy"
# Source roll rates that are never re-derived for the own book.
FROZEN_ROLL_RATES = ("SR", "SR_Sold")

# Capital-area cities reported under the state NCR.
NCR_CITIES = (
    "Delhi East", "Ghaziabad", "Greater Noida West", "New Delhi West", "Delhi North", "Faridabad",
    "New Delhi South", "New Delhi Central", "New Delhi South West", "Noida", "Gautam Buddha Nagar",
)
# Cities reported under the state Haryana.
HARYANA_CITIES = ("Gurgaon",)
# Delhi districts reported as the city Delhi.
DELHI_DISTRICTS = (
    "New Delhi South", "New Delhi Central", "New Delhi South West", "New Delhi West", "Delhi East",
    "Delhi North", "Delhi South", "Delhi West",
)
# Localities reported as the city Noida.
NOIDA_LOCALITIES = ("Greater Noida West",)
# States of each sales region.
SOUTH_STATES = ("Karnataka", "Tamil Nadu", "Telangana", "Kerala", "Andhra Pradesh", "Hyderabad", "Pondicherry")
WEST_STATES = ("Maharashtra", "Madhya Pradesh", "Gujarat", "Goa", "Dadra & Nagar Haveli", "Daman & Diu")
NORTH_EAST_STATES = (
    "NCR", "West Bengal", "Uttar Pradesh", "Punjab", "Rajasthan", "Haryana", "Uttarakhand", "Bihar",
    "Himachal Pradesh", "Jharkhand", "Assam", "Chandigarh", "Odisha",
)

POOL_COLUMNS = ["loan_id", "pool", "pool_class", "loan_status", "partner_name", "pos", "tos"]


def _flag(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit("N"))


def pool_class(repo: F.Column, liq: F.Column, status: F.Column, pos: F.Column, tos: F.Column,
               eligible_statuses: tuple[str, ...], threshold: int) -> F.Column:
    """Eligible, repossessed or liquidated; NULL for a loan in none of the classes."""
    bal = (pos > threshold) & (tos > threshold)
    return (
        F.when(bal & (repo == "N") & (liq == "N") & status.isin(*eligible_statuses), ELIGIBLE)
        .when(bal & (repo == "Y") & (liq == "N") & status.isin("Active", "Active Repossession"), REPOSSESSED)
        .when(bal & (repo == "Y") & (liq == "Y"), LIQUIDATED)
    )


def loan_terms(loans: DataFrame, partner_emi: DataFrame | None = None) -> DataFrame:
    """Instalment amount and monthly due cycle per loan from the versioned master.

    The chosen version has the latest first-EMI date (NULLs last), then the
    latest update.  A missing EMI amount falls back to the latest non-null one
    of the loan's versions, then to the latest partner report
    (``partner_emi``: ``loan_id, expected_emi, report_date``) when given.
    """
    chosen = latest_per_key(
        loans, ["loan_id"], [F.col("first_emi_due_date").desc_nulls_last(), F.col("updated_at").desc()]
    ).select("loan_id", "first_emi_due_date", F.col("emi_amount").alias("_chosen_emi"))
    known = latest_per_key(
        loans.filter(F.col("emi_amount").isNotNull()), ["loan_id"], [F.col("updated_at").desc()]
    ).select("loan_id", F.col("emi_amount").alias("_known_emi"))
    out = chosen.join(per_loan(known), "loan_id", "left")
    fallbacks = [F.col("_chosen_emi"), F.col("_known_emi")]
    if partner_emi is not None:
        rep = latest_per_key(
            partner_emi.filter(F.col("expected_emi").isNotNull()), ["loan_id"], [F.col("report_date").desc()]
        ).select("loan_id", F.col("expected_emi").cast("decimal(18,2)").alias("_partner_emi"))
        out = out.join(per_loan(rep), "loan_id", "left")
        fallbacks.append(F.col("_partner_emi"))
    return out.select(
        "loan_id", "first_emi_due_date", F.coalesce(*fallbacks).alias("emi_amount"),
        F.dayofmonth("first_emi_due_date").alias("cycle_day"),
    )


def primary_pool(days: DataFrame, start=DEFAULT.pool_start, own_partner: str = DEFAULT.own_partner,
                 threshold: int = DEFAULT.balance_threshold) -> DataFrame:
    """Own-book loans on ``start`` classified as eligible, repossessed or liquidated."""
    d = days.filter((F.col("event_date") == F.lit(start)) & (F.col("partner_name") == own_partner))
    cls = pool_class(
        _flag("repo_status"), _flag("liquidation_status"), F.col("loan_status"),
        F.col("principal_outstanding_amount"), F.col("total_outstanding_amount"),
        ("Active", "Write off 365", "Subrogated"), threshold,
    )
    return d.select(
        "loan_id", cls.alias("pool_class"), "loan_status",
        F.col("principal_outstanding_amount").alias("pos"), F.col("total_outstanding_amount").alias("tos"),
    ).filter(F.col("pool_class").isNotNull())


def subrogated_pool(snapshot: DataFrame) -> DataFrame:
    """The latest subrogation cohort, all eligible; POS is the opening and TOS the current balance.

    ``snapshot``: ``loan_id, partner_loan_id, partner_name, loan_status,
    current_balance, opening_balance, cohort_month, allocation_dpd_bracket, roll_rate``.
    """
    latest = snapshot.select(F.max("cohort_month")).scalar()
    s = snapshot.filter(F.col("cohort_month") == latest)
    return s.select(
        "loan_id", F.lit(ELIGIBLE).alias("pool_class"), "loan_status", "partner_name",
        F.col("opening_balance").alias("pos"), F.col("current_balance").alias("tos"),
        "cohort_month", "allocation_dpd_bracket", "roll_rate",
    )


def settled_on(liquidations: DataFrame) -> DataFrame:
    """Settlement date per loan from the liquidation feed (day-first text dates)."""
    return (
        liquidations.filter(F.col("final_status") == SETTLED)
        .select("loan_id", F.try_to_date("date_of_settlement", SETTLEMENT_DATE_FORMAT).alias("settled_on"))
        .groupBy("loan_id")
        .agg(F.min("settled_on").alias("settled_on"))
    )


def secondary_pool(
    days: DataFrame, liquidations: DataFrame | None, subrogated_ids: DataFrame, start=DEFAULT.pool_start,
    own_partner: str = DEFAULT.own_partner, threshold: int = DEFAULT.balance_threshold,
    ignore_null_exclusions: bool = False,
) -> DataFrame:
    """Other partners' loans on ``start``, less subrogated ids, with liquidation from the feed.

    Exclusion follows ``NOT IN`` semantics: one NULL among ``subrogated_ids``
    (column ``loan_id``) empties the pool unless ``ignore_null_exclusions``.
    Loans that fall in no class stay in the pool with a NULL class.  Without a
    settlement feed the snapshot's own liquidation flag is used.
    """
    d = days.filter((F.col("event_date") == F.lit(start)) & (F.col("partner_name") != own_partner))
    ids = subrogated_ids.select(F.col("loan_id").alias("_sid"))
    kept = d.join(per_loan(ids.filter(F.col("_sid").isNotNull())), d["loan_id"] == F.col("_sid"), "left_anti")
    if not ignore_null_exclusions:
        nulls = ids.select(F.count_if(F.col("_sid").isNull())).scalar()
        kept = kept.filter(nulls == 0)
    if liquidations is not None:
        kept = kept.join(per_loan(settled_on(liquidations)), "loan_id", "left")
        liq = F.when(F.col("settled_on") <= F.col("event_date"), "Y").otherwise("N")
    else:
        liq = _flag("liquidation_status")
    cls = pool_class(
        _flag("repo_status"), liq, F.col("loan_status"), F.col("principal_outstanding_amount"),
        F.col("total_outstanding_amount"), ("Active", "Write off 365"), threshold,
    )
    return kept.select(
        "loan_id", cls.alias("pool_class"), "loan_status", "partner_name",
        F.col("principal_outstanding_amount").alias("pos"), F.col("total_outstanding_amount").alias("tos"),
    )


def report_period(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First and last reporting day: the 2nd of the month of ``as_of - 1`` to ``as_of``."""
    run_month = (as_of - dt.timedelta(days=1)).replace(day=1)
    return run_month + dt.timedelta(days=1), as_of


def reporting_days(spark, as_of: dt.date, activity: DataFrame | None = None) -> DataFrame:
    """Days of the run month from its 2nd to ``as_of``, limited to days seen in ``activity``.

    The run month is the month of the day before ``as_of``, so a run on the 1st
    reports the whole previous month.  At most 31 rows.
    """
    first, _ = report_period(as_of)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(as_of))).alias("day"))
    if activity is not None:
        seen = activity.select(F.col("day")).filter(F.col("day").between(F.lit(first), F.lit(as_of))).distinct()
        days = days.join(seen, "day", "left_semi")
    return days


def union_pools(primary: DataFrame, subrogated: DataFrame, secondary: DataFrame, own_partner: str = DEFAULT.own_partner) -> DataFrame:
    """One row per loan: subrogated beats own book beats secondary on overlap."""
    p = primary.select("loan_id", F.lit("primary").alias("pool"), "pool_class", "loan_status",
                       F.lit(own_partner).alias("partner_name"), "pos", "tos", F.lit(1).alias("_prio"))
    s = subrogated.select("loan_id", F.lit("subrogated").alias("pool"), "pool_class", "loan_status",
                          "partner_name", "pos", "tos", F.lit(0).alias("_prio"))
    q = secondary.select("loan_id", F.lit("secondary").alias("pool"), "pool_class", "loan_status",
                         "partner_name", "pos", "tos", F.lit(2).alias("_prio"))
    return latest_per_key(p.unionByName(s).unionByName(q), ["loan_id"], [F.col("_prio")]).drop("_prio")


def pool_days(pools: DataFrame, terms: DataFrame, loans: DataFrame, report_days: DataFrame,
              start=DEFAULT.pool_start) -> DataFrame:
    """Expand pool loans to loan x reporting day.

    Drops test-like ids and loans whose first EMI falls after the pool month or
    that were disbursed in or after it.  The pool is filtered before it is
    expanded, and each loan is expanded by a bounded date sequence.
    """
    month = F.trunc(F.lit(start), "month")
    sanction = loans.groupBy("loan_id").agg(F.max("loan_sanction_date").alias("loan_sanction_date"))
    p = (
        pools.filter(~is_test_loan_id("loan_id"))
        .join(per_loan(terms.select("loan_id", "first_emi_due_date", "emi_amount", "cycle_day")), "loan_id", "inner")
        .join(per_loan(sanction), "loan_id", "inner")
        .filter((month_start("first_emi_due_date") <= month) & (F.col("loan_sanction_date") < month))
    )
    # Scalar subqueries, evaluated inside the query: the reporting days are at
    # most one month (31 rows), which is also what makes their broadcast safe.
    bounds = report_days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    expanded = p.withColumn("day", F.explode(F.sequence(lo, hi)))
    return expanded.join(F.broadcast(report_days), "day", "left_semi")


def daily_position(
    pool_days_df: DataFrame, days: DataFrame, subrogation: DataFrame | None,
    own_partner: str = DEFAULT.own_partner, liquidations: DataFrame | None = None,
) -> DataFrame:
    """Opening state from the day before and current state from the day itself.

    Both snapshot reads are equi-joins on ``(loan_id, day)``; a missing day gives
    NULLs (no carry forward).  Subrogated loans take opening bucket and roll
    rate from their cohort, a NULL current bucket and the opening balance as
    POS and TOS.  Liquidation is the snapshot flag for the own book and the
    settlement feed for other partners.
    """
    cur = F.struct(
        F.col("loan_status").alias("updated_status"), F.col("current_dpd").alias("_cur_dpd"),
        F.col("roll_rate").alias("_roll_rate"), F.col("repo_status").alias("_repo"),
        F.col("liquidation_status").alias("_liq"), F.col("partner_loan_id"),
        F.col("principal_outstanding_amount").alias("_pos"), F.col("total_outstanding_amount").alias("_tos"),
        "bounce_flag",
    )
    opening = F.struct(
        F.col("current_dpd").alias("_open_dpd"), F.col("pre_bounce_segment"), F.col("post_bounce_segment"),
    )
    # Each snapshot row is the current state of its own day and the opening
    # state of the next day: one read of the snapshot, grouped once by
    # (loan, day), where two shifted reads would each need a join.  The
    # snapshot has one row per loan-day, so each group holds at most one of each.
    no_cur = F.lit(None).cast(days.select(cur).schema[0].dataType)
    no_open = F.lit(None).cast(days.select(opening).schema[0].dataType)
    as_current = F.struct(F.col("event_date").alias("day"), cur.alias("_cur"), no_open.alias("_open"))
    as_opening = F.struct(F.date_add("event_date", 1).alias("day"), no_cur.alias("_cur"), opening.alias("_open"))
    states = (
        days.select("loan_id", F.inline(F.array(as_current, as_opening)))
        .groupBy("loan_id", "day")
        .agg(F.max("_cur").alias("_cur"), F.max("_open").alias("_open"))
        .select("loan_id", "day", "_cur.*", "_open.*")
    )
    j = pool_days_df.join(per_loan(states), ["loan_id", "day"], "left")
    sub = F.col("pool") == "subrogated"
    if subrogation is not None:
        # A loan may be handed over in several cohorts; its latest one holds.
        coh = latest_per_key(subrogation, ["loan_id"], [F.col("cohort_month").desc()]).select(
            "loan_id", F.col("allocation_dpd_bracket").alias("_coh_dpd"), F.col("roll_rate").alias("_coh_rr"),
            F.col("opening_balance").alias("_coh_open"),
        )
        j = j.join(per_loan(coh), "loan_id", "left")
    else:
        j = j.withColumns({"_coh_dpd": F.lit(None).cast("string"), "_coh_rr": F.lit(None).cast("string"),
                           "_coh_open": F.lit(None).cast("decimal(18,2)")})
    if liquidations is not None:
        j = j.join(per_loan(settled_on(liquidations)), "loan_id", "left")
    else:
        j = j.withColumn("settled_on", F.lit(None).cast("date"))
    own_liq = F.coalesce(F.col("_liq"), F.lit("N"))
    other_liq = own_liq if liquidations is None else F.when(F.col("settled_on") <= F.col("day"), "Y").otherwise("N")
    return j.select(
        "loan_id", "day", "pool", "pool_class", F.col("loan_status").alias("pool_status"), "partner_name",
        "partner_loan_id", "first_emi_due_date", "emi_amount", "cycle_day",
        F.when(sub, F.col("_coh_dpd")).otherwise(F.col("_open_dpd")).alias("opening_dpd"),
        F.when(sub, F.lit(None).cast("string")).otherwise(F.col("_cur_dpd")).alias("current_dpd"),
        F.when(sub, F.col("_coh_rr")).otherwise(F.col("_roll_rate")).alias("source_roll_rate"),
        F.when(sub & F.col("updated_status").isNotNull(), F.lit("Subrogated")).otherwise(F.col("updated_status")).alias("updated_status"),
        F.coalesce(F.col("_repo"), F.lit("N")).alias("repo_status"),
        F.when(F.col("partner_name") == own_partner, own_liq).otherwise(other_liq).alias("liquidation_status"),
        F.when(sub, F.col("_coh_open")).otherwise(F.col("_pos")).alias("pos"),
        F.when(sub, F.col("_coh_open")).otherwise(F.col("_tos")).alias("tos"),
        "bounce_flag", "pre_bounce_segment", "post_bounce_segment",
    )


def classify_roll_rate(
    df: DataFrame, own_partner: str = DEFAULT.own_partner, equal_forward_partner: str = DEFAULT.roll_forward_partner,
    normalize_buckets: bool = True,
) -> DataFrame:
    """Normal, Roll-back, Roll-forward or Stable from bucket ranks and partner overrides.

    A serviced loan is stable from the day it is repossessed or liquidated.

    With ``normalize_buckets`` (the default) the raw values are first brought to
    one spelling (case, spaces and ``a-b DPD`` forms) and ranked by their
    display label.  Without it ranks are read off the raw text, as legacy
    reports do, so only the dashed spellings rank and most loans keep the
    source roll rate.
    """
    o, c = F.col("opening_dpd"), F.col("current_dpd")
    if normalize_buckets:
        o, c = B.normalize(o), B.normalize(c)
    o_label, c_label = B.label(o), B.label(c)
    if normalize_buckets:
        # These two have no ranked label of their own: just past Current, and past every band.
        o_rank, c_rank = (
            F.when(raw == B.WRITE_OFF, 14).when(raw == "Current to X", 1).otherwise(B.rank(named))
            for raw, named in ((o, o_label), (c, c_label))
        )
    else:
        o_rank, c_rank = B.rank(o), B.rank(c)
    status = F.col("pool_status")
    own = F.col("partner_name") == own_partner
    rr = (
        F.when(own & F.col("source_roll_rate").isin(*FROZEN_ROLL_RATES), "Stable")
        .when(~own & ((F.col("repo_status") == "Y") | (F.col("liquidation_status") == "Y")), "Stable")
        .when(status == "Subrogated", F.col("source_roll_rate"))
        .when(status.isNotNull() & (c_rank == 0), "Normal")
        .when(status.isNotNull() & (c_rank < o_rank), "Roll-back")
        .when(status.isNotNull() & ((c_rank > o_rank) | ((c_rank == 14) & (o_rank == 14))), "Roll-forward")
        .when(status.isNotNull() & (c_rank == o_rank) & (F.col("partner_name") == equal_forward_partner), "Roll-forward")
        .when(status.isNotNull() & (c_rank == o_rank), "Stable")
        .otherwise(F.col("source_roll_rate"))
    )
    return df.withColumns({
        "opening_label": o_label, "current_label": c_label,
        "opening_group": B.group(o), "current_group": B.group(c),
        "opening_rank": o_rank, "current_rank": c_rank, "roll_rate": rr,
    })


def latest_visit(visits: DataFrame) -> DataFrame:
    """Each loan's latest field visit (``loan_id, visit_purpose, allocation_month, visit_status,
    visit_date_time, agent_marked_status, remarks, author, created``)."""
    v = latest_per_key(visits, ["loan_id"], [F.col("visit_date_time").desc(), F.col("created").desc()])
    return v.select(
        F.col("loan_id").alias("_visit_loan"), "visit_purpose", F.col("allocation_month").alias("visit_month"),
        "visit_status", "visit_date_time", "agent_marked_status", "remarks", F.col("author").alias("visit_spoc"),
    )


def agent_assignment(allocations: DataFrame, staff: DataFrame | None = None, visits: DataFrame | None = None) -> DataFrame:
    """Latest field allocation per loan and who holds it; in-house staff form one agency.

    Telecalling teams are excluded.  With ``staff`` (``case_type, agency_team,
    employee_id, emp_name, acm_name, rcm_name, ncm_name``) managers are added by
    employee id for in-house holders and by lower-trimmed agency name otherwise,
    through one equi-join on a tagged key.  With ``visits`` the loan's latest
    field visit is full-joined, so loans with only a visit or only an
    allocation both appear.
    """
    a = allocations.filter((F.col("event") == "ALLOCATED") & ~F.lower("user_team").contains("tele"))
    kept = latest_per_key(a, ["loan_id"], [F.col("event_ts").desc(), F.col("doc_created_at").desc()])
    out = kept.select(
        "loan_id", "employee_id", "user_team",
        F.when(F.lower("user_team").startswith("inhouse"), F.lit("Inhouse")).otherwise(F.col("user_team")).alias("agency"),
        F.col("event_ts").alias("allocated_at"),
    )
    if visits is not None:
        v = latest_visit(visits)
        out = out.join(v, out["loan_id"] == v["_visit_loan"], "full").withColumn(
            "loan_id", F.coalesce(out["loan_id"], v["_visit_loan"])
        ).drop("_visit_loan")
    if staff is None:
        return out
    inhouse = F.col("agency") == "Inhouse"
    out = out.withColumn(
        "_staff_key",
        F.when(inhouse, F.concat(F.lit("emp:"), F.col("employee_id")))
        .otherwise(F.concat(F.lit("agency:"), F.lower(F.trim("agency")))),
    )
    s = staff.select(
        F.concat(F.lit("emp:"), F.col("employee_id")).alias("_staff_key"), "emp_name", "acm_name", "rcm_name", "ncm_name"
    ).unionByName(
        staff.select(
            F.concat(F.lit("agency:"), F.lower(F.trim("agency_team"))).alias("_staff_key"),
            "emp_name", "acm_name", "rcm_name", "ncm_name",
        )
    )
    s = latest_per_key(s, ["_staff_key"], [])
    return out.join(s, "_staff_key", "left").drop("_staff_key")


def applicant_profile(loans: DataFrame) -> DataFrame:
    """Applicant attributes of the current loan version with normalised city, state and region.

    The region is read from the state as recorded, before the capital-area
    override, as the regional reports do.
    """
    cur = latest_per_key(loans, ["loan_id"], [F.col("updated_at").desc()])
    city, state = F.col("applicant_city"), F.col("applicant_state")
    return cur.select(
        "loan_id", "partner_name", "product_type",
        F.trim("applicant_name").alias("applicant_name"),
        F.right(F.regexp_replace("applicant_contact_number", r"\D", ""), F.lit(10)).alias("applicant_contact_number"),
        F.when(city.isin(*DELHI_DISTRICTS), "Delhi").when(city.isin(*NOIDA_LOCALITIES), "Noida").otherwise(city).alias("applicant_city"),
        F.when(city.isin(*NCR_CITIES), "NCR").when(city.isin(*HARYANA_CITIES), "Haryana").otherwise(state).alias("applicant_state"),
        F.when(state.isin(*SOUTH_STATES), "South").when(state.isin(*WEST_STATES), "West")
        .when(state.isin(*NORTH_EAST_STATES), "North & East").alias("applicant_region"),
        "vehicle_make_model", "loan_sanction_date", "maturity_date", "loan_tenure", "loan_status",
    )


def day_charges(charges: DataFrame) -> DataFrame:
    """That day's charge position per loan-day (``loan_id, day``), from :func:`daily_charges` rows."""
    return charges.select(
        "loan_id", F.col("event_date").alias("day"),
        "total_charges_till_date", "total_charges_received_till_date", "total_charges_due_till_date",
        "total_charges_received_monthly",
    )


def latest_payment(payments: DataFrame, start=DEFAULT.pool_start) -> DataFrame:
    """Each loan's latest payment since ``start`` (one row per loan); ``PRESENT`` modes read as NACH."""
    return latest_per_key(
        payments.filter(F.col("transaction_date") >= F.lit(start)), ["loan_id"], [F.col("transaction_date").desc()]
    ).select(
        "loan_id", F.col("transaction_date").alias("last_payment_date"),
        F.col("amount").alias("last_payment_amount"), normalized_mode("mode_of_payment").alias("last_payment_mode"),
    )


def legal_stages(legal: DataFrame) -> DataFrame:
    """Legal stages synced per loan-day (``loan_id, sync_time, final_legal_status, ...``), the last sync of the day."""
    return latest_per_key(
        legal.withColumn("day", F.to_date("sync_time")), ["loan_id", "day"], [F.col("sync_time").desc()]
    ).drop("sync_time")


def daily_enrichment(
    pool_days_df: DataFrame, charges: DataFrame, payments: DataFrame, start=DEFAULT.pool_start,
    legal: DataFrame | None = None,
) -> DataFrame:
    """Per pool loan-day: that day's charges and the loan's latest payment since ``start``.

    The latest payment is stamped on every day of the loan (the master table is
    a month view, not point in time); ``PRESENT`` modes read as NACH.  With
    ``legal`` (``loan_id, sync_time, final_legal_status, ...``) the stages synced
    on exactly that day are added.
    """
    out = pool_days_df.select("loan_id", "day").join(per_loan(day_charges(charges)), ["loan_id", "day"], "left")
    out = out.join(per_loan(latest_payment(payments, start)), "loan_id", "left")
    if legal is not None:
        out = out.join(per_loan(legal_stages(legal)), ["loan_id", "day"], "left")
    return out


def excess_balance(entries: DataFrame) -> DataFrame:
    """Per loan the sum of excess balances (stored in hundredths) in rupees, kept when positive."""
    return (
        entries.groupBy(F.col("finreference").alias("loan_id"))
        .agg((F.sum("balanceamt") / 100).cast("decimal(18,2)").alias("excess_amount"))
        .filter(F.col("excess_amount") > 0)
    )


def monthly_presentations(presentations: DataFrame) -> DataFrame:
    """One auto-debit per loan and due month with its outcome: accepted first, then rejected, then unknown."""
    pref = F.when(F.col("bounce_flag") == 0, 0).when(F.col("bounce_flag") == 1, 1).otherwise(2)
    kept = latest_per_key(
        presentations.withColumn("_due_month", month_start("emi_due_date")).withColumn("_pref", pref),
        ["loan_id", "_due_month"], [F.col("_pref")],
    )
    status = F.when(F.col("bounce_flag") == 0, "ACCEPTED").when(F.col("bounce_flag") == 1, "REJECTED")
    return kept.select("loan_id", "emi_due_date", status.alias("debit_status"))


def debit_status(presentations: DataFrame) -> DataFrame:
    """Per loan and day, the month's auto-debit outcome, valid for a month from its due date.

    Validity runs from the due date to the day before the same day of
    the next month (clamped to month end).
    """
    days = F.sequence(F.col("emi_due_date"), F.date_sub(F.add_months("emi_due_date", 1), 1))
    return monthly_presentations(presentations).select("loan_id", F.explode(days).alias("day"), "emi_due_date", "debit_status")
