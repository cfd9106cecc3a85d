"""Run parameters shared by the jobs.

Every literal date, partner, campaign and threshold that a job depends on lives
here, so a run is reproducible and can be re-pointed at another period without
editing job code.  Values are applied as literals, which lets Spark prune
files and partitions at planning time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class RunConfig:
    # Reporting day for call lists and instalment views.
    as_of: dt.date = dt.date(2026, 3, 20)
    # The lender's own book; other partners are serviced loans.
    own_partner: str = "PartnerX"
    # Partner whose equal-rank months count as roll-forward.
    roll_forward_partner: str = "PartnerZ"
    # Partner shown as subrogated on subrogated pool rows.
    subrogating_partner: str = "PartnerY"
    # Bot campaign whose calls are attributed.
    campaign: str = "chg_bot_c1"
    # Bot campaigns counted in the calling funnel.
    funnel_campaigns: tuple[str, ...] = ("chg_bot_c1", "chg_bot_c2")
    # Month of the agency calling list.
    campaign_month: dt.date = dt.date(2026, 3, 1)
    # Snapshot day that defines the month's collections pool.
    pool_start: dt.date = dt.date(2026, 3, 2)
    # Last reporting day of the master table.
    master_as_of: dt.date = dt.date(2026, 4, 1)
    # Window for the month-start bucket carry.
    window_start: dt.date = dt.date(2026, 1, 1)
    window_end: dt.date = dt.date(2026, 3, 31)
    # First month of the plan sheet (month_sort = 1).
    first_target_month: dt.date = dt.date(2026, 4, 1)
    # First month of the plan sheet that daily actuals are held against.
    first_attainment_month: dt.date = dt.date(2026, 1, 1)
    # Balances and charges at or below this are treated as settled.
    balance_threshold: int = 100
    # A bot call or agency call of at least this many seconds is answered.
    answer_seconds: int = 10
    # Permitted calling hours (local) and calls a day to one borrower, all channels together.
    calls_from: dt.time = dt.time(8)
    calls_to: dt.time = dt.time(19)
    max_daily_calls: int = 3
    # First and last month of the collection efficiency report.
    efficiency_months: tuple[dt.date, dt.date] = (dt.date(2026, 1, 1), dt.date(2026, 3, 1))
    # Month whose missed instalments are predicted.
    risk_month: dt.date = dt.date(2026, 3, 1)
    # Days before a payment that a call may take credit for it.
    lookback_days: int = 7
    # Call logs are in UTC; local time is UTC + 5:30.
    local_offset_minutes: int = 330
    # Day of month on which status and balances are locked.
    lock_day: int = 2
    # Log2 of the entries of a distinct-count sketch: exact below 4096 loans, 1.6% error beyond.
    approx_lg_entries: int = 12
    # Midnights at which one nightly delivery ends and the next begins.
    delivery_cuts: tuple[dt.date, ...] = (dt.date(2026, 3, 30), dt.date(2026, 3, 31), dt.date(2026, 4, 1))
    # Shared folder of the published tables and stream checkpoints, which the next run goes on from; None for a fresh one.
    tables_root: str | None = None
    # First and last call month of a bot or combined attribution run; None for every month.
    attribution_months: tuple[dt.date, dt.date] | None = None
    extra: dict = field(default_factory=dict)


DEFAULT = RunConfig()
