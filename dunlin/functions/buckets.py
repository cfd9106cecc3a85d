"""Delinquency bucket schemes.

Snapshots carry the days-past-due bucket as text (``Current``, ``Current to X``,
``1 to 29`` ... ``330 to 359`` in 30-day bands, ``360+``).  Reports show it
under four schemes: a scenario, a display label, a coarser group and a numeric
rank used to tell roll-back from roll-forward.  The schemes are built here from
the band rule, as literal maps evaluated inside Spark.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thirty-day bands from 1 to 359 days past due: (1, 29), (30, 59), ... (330, 359).
BANDS: list[tuple[int, int]] = [(1 if i == 0 else 30 * i, 30 * i + 29) for i in range(12)]

CURRENT_SPELLINGS = ("Current", "current")
CURRENT_TO_X_SPELLINGS = ("Current To X", "current to x")
WRITE_OFF = "360+"


def _raw(lo: int, hi: int) -> str:
    return f"{lo} to {hi}"


def _dashed(lo: int, hi: int) -> str:
    return f"{lo}-{hi} DPD"


def _scenario_map() -> dict[str, str]:
    m = {"Current": "Current", "Current to X": "Current to X", WRITE_OFF: "Write-off 365+"}
    for lo, hi in BANDS:
        if hi < 90:
            m[_raw(lo, hi)] = f"{_raw(lo, hi)} DPD"
        elif hi < 180:
            m[_raw(lo, hi)] = "90 to 179 DPD"
        else:
            m[_raw(lo, hi)] = "180 to 365 DPD"
    return m


def _label_map(grouped: bool) -> dict[str, str]:
    m = {s: "Current" for s in CURRENT_SPELLINGS}
    m.update({s: "Current To X" for s in CURRENT_TO_X_SPELLINGS})
    m[WRITE_OFF] = "Writeoff-365"
    for lo, hi in BANDS:
        if grouped and 90 <= lo < 180:
            m[_raw(lo, hi)] = "90-179 DPD"
        elif grouped and lo >= 180:
            m[_raw(lo, hi)] = "180-365 DPD"
        else:
            m[_raw(lo, hi)] = _dashed(lo, hi)
    return m


def _rank_map() -> dict[str, int]:
    m = {s: 0 for s in CURRENT_SPELLINGS}
    m.update({s: 1 for s in CURRENT_TO_X_SPELLINGS})
    for i, (lo, hi) in enumerate(BANDS):
        m[_dashed(lo, hi)] = i + 2
    m[WRITE_OFF] = 14
    return m


SCENARIO = _scenario_map()
LABEL = _label_map(grouped=False)
GROUP = _label_map(grouped=True)
RANK = _rank_map()
# Labels rank by themselves: the write-off label is worst, and raw spellings that no label uses have no rank.
LABEL_RANK = {"Current": 0, "Current To X": 1} | {_dashed(lo, hi): i + 2 for i, (lo, hi) in enumerate(BANDS)} | {"Writeoff-365": 14}


def _lookup(mapping: dict, c: Column) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])[c]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scenario(c: Column | str) -> Column:
    """Scenario of a raw bucket; anything unknown, NULL included, is ``Others``."""
    return F.coalesce(_lookup(SCENARIO, _col(c)), F.lit("Others"))


def label(c: Column | str) -> Column:
    """Display label of a raw bucket; unknown values pass through unchanged."""
    c = _col(c)
    return F.coalesce(_lookup(LABEL, c), c)


def group(c: Column | str) -> Column:
    """Bucket group: the label with the 90-179 and 180-359 bands merged."""
    c = _col(c)
    return F.coalesce(_lookup(GROUP, c), c)


def rank(c: Column | str) -> Column:
    """Numeric rank of a bucket value, read on the dashed label spelling; else NULL."""
    return _lookup(RANK, _col(c)).cast("int")


def label_rank(c: Column | str) -> Column:
    """Numeric rank of a display label; unknown labels have none."""
    return _lookup(LABEL_RANK, _col(c)).cast("int")


def normalize(c: Column | str) -> Column:
    """Canonical raw spelling: trims, ignores case and accepts ``a-b DPD`` for ``a to b``."""
    s = F.lower(F.trim(_col(c)))
    m = {"current": "Current", "current to x": "Current to X", WRITE_OFF: WRITE_OFF}
    for lo, hi in BANDS:
        m[_raw(lo, hi)] = _raw(lo, hi)
        m[_dashed(lo, hi).lower()] = _raw(lo, hi)
    return F.coalesce(_lookup(m, s), _col(c))
