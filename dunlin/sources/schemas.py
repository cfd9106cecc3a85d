"""Declared schemas of the landed feeds.

Each source is read with its schema, so a feed that drifts (a renamed column,
a changed type) fails at the boundary instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CHARGE_TYPES = ("bounce", "penal_interest", "late_payment", "legal_notice", "visit", "fuel")


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,2)": MONEY,
}


def _struct(fields: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in fields])


_LOANS = [
    ("loan_id", "string"), ("updated_at", "timestamp_ntz"), ("partner_name", "string"),
    ("product_type", "string"), ("applicant_name", "string"), ("applicant_contact_number", "string"),
    ("applicant_city", "string"), ("applicant_state", "string"), ("emi_amount", "decimal(18,2)"),
    ("emi_date", "int"), ("first_emi_due_date", "date"), ("loan_sanction_date", "date"),
    ("maturity_date", "date"), ("loan_tenure", "int"), ("loan_status", "string"),
    ("vehicle_make_model", "string"),
]

_LOAN_DAYS = [
    ("loan_id", "string"), ("event_date", "date"), ("partner_name", "string"),
    ("partner_loan_id", "string"), ("loan_status", "string"), ("allocation_dpd_bracket", "string"),
    ("current_dpd", "string"), ("roll_rate", "string"), ("repo_status", "string"),
    ("liquidation_status", "string"), ("principal_outstanding_amount", "decimal(18,2)"),
    ("total_outstanding_amount", "decimal(18,2)"), ("historical_charges", "decimal(18,2)"),
    ("bounce_flag", "int"), ("pre_bounce_segment", "string"), ("post_bounce_segment", "string"),
    ("loaded_at", "timestamp_ntz"),
]

_LEDGER = [("loan_id", "string"), ("event_date", "date"), ("source_feed", "string")] + [
    (f"{t}_{k}", "decimal(18,2)")
    for t in CHARGE_TYPES
    for k in ("till_date", "received_till_date", "waiver_till_date", "received_monthly")
] + [("total_charges_till_date", "decimal(18,2)"), ("total_charges_received_till_date", "decimal(18,2)")]

_PAYMENTS = [
    ("loan_id", "string"), ("transaction_id", "string"), ("transaction_date", "date"),
    ("source_feed", "string"), ("mode_of_payment", "string"),
    ("fee_charges_portion_derived", "decimal(18,2)"), ("penalty_charges_portion_derived", "decimal(18,2)"),
    ("principal_portion_derived", "decimal(18,2)"), ("interest_portion_derived", "decimal(18,2)"),
    ("amount", "decimal(18,2)"),
]

_SCHEDULE = [
    ("loan_id", "string"), ("installment_no", "int"), ("due_date", "date"),
    ("installment_amount", "decimal(18,2)"), ("principal", "decimal(18,2)"),
    ("interest", "decimal(18,2)"), ("payment_date", "date"),
]

_VOICE_CALLS = [
    ("created_at", "timestamp_ntz"), ("source_feed", "string"), ("metadata", "string"),
    ("result_insights", "string"),
]

_CALL_ATTEMPTS = [
    ("campaign_id", "string"), ("created_at", "timestamp_ntz"), ("request_data", "string"),
    ("meta_data", "string"),
]

_AGENT_CALLS = [
    ("shoot_id", "string"), ("loan_id", "string"), ("customer_contact_number", "string"),
    ("allocation_month", "date"), ("call_start_time", "timestamp_ntz"), ("call_status", "string"),
    ("total_talk_time_duration", "string"), ("disposition", "string"),
]

_AOP_TARGETS = [
    ("region", "string"), ("region_sort", "int"), ("bucket", "string"), ("bucket_sort", "int"),
    ("month", "string"), ("month_sort", "int"), ("checkpoint", "string"), ("metric", "string"),
    ("value", "string"),
]

_FIELD_ALLOCATIONS = [
    ("loan_id", "string"), ("employee_id", "string"), ("source", "string"), ("user_team", "string"),
    ("event", "string"), ("user_role", "string"), ("event_ts", "timestamp_ntz"),
    ("doc_created_at", "timestamp_ntz"),
]

_DEBIT_PRESENTATIONS = [
    ("loan_id", "string"), ("month", "string"), ("emi_due_date", "date"), ("bounce_flag", "int"),
    ("nach_type_flag", "string"),
]

_SEGMENTS = [("loan_id", "string"), ("new_segments", "string"), ("etl_date", "date")]

_AGENT_CALL_TEAMS = [("shoot_id", "string"), ("agency", "string"), ("caller_id", "string")]

_PLAN_BUCKETS = [("snapshot_bucket", "string"), ("plan_bucket", "string"), ("bucket_rank", "int")]

_PLAN_REGIONS = [("state", "string"), ("region", "string")]

FIELDS: dict[str, list[tuple[str, str]]] = {
    "loans": _LOANS,
    "loan_days": _LOAN_DAYS,
    "charge_ledger": _LEDGER,
    "payments": _PAYMENTS,
    "schedule": _SCHEDULE,
    "voice_calls": _VOICE_CALLS,
    "call_attempts": _CALL_ATTEMPTS,
    "agent_calls": _AGENT_CALLS,
    "aop_targets": _AOP_TARGETS,
    "field_allocations": _FIELD_ALLOCATIONS,
    "debit_presentations": _DEBIT_PRESENTATIONS,
    "segments": _SEGMENTS,
    "agent_call_teams": _AGENT_CALL_TEAMS,
    "aop_targets_prior": _AOP_TARGETS,
    "plan_buckets": _PLAN_BUCKETS,
    "plan_regions": _PLAN_REGIONS,
}

SCHEMAS: dict[str, T.StructType] = {
    name: _struct(fields) for name, fields in FIELDS.items()
}

LOAN_DAY_COLUMNS = [n for n, _ in _LOAN_DAYS]
LOAN_COLUMNS = [n for n, _ in _LOANS]
PAYMENT_COLUMNS = [n for n, _ in _PAYMENTS]
