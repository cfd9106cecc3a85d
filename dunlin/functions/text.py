"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# H:M:S with one or two digits per field.
_HMS = r"^(\d{1,2}):(\d{1,2}):(\d{1,2})$"


def hms_seconds(c: Column | str) -> Column:
    """``HH:MM:SS`` text to whole seconds; hours 0-23, minutes and seconds 0-59.

    Anything else (empty text, ``25:00:00``, ``n/a``) gives NULL.
    """
    s = F.col(c) if isinstance(c, str) else c
    ok = s.rlike(_HMS)
    h = F.regexp_extract(s, _HMS, 1).cast("int")
    m = F.regexp_extract(s, _HMS, 2).cast("int")
    sec = F.regexp_extract(s, _HMS, 3).cast("int")
    valid = ok & (h <= 23) & (m <= 59) & (sec <= 59)
    return F.when(valid, h * 3600 + m * 60 + sec)


def last_chars(c: Column | str, n: int = 10) -> Column:
    """Last ``n`` characters, e.g. a phone number without its country prefix."""
    s = F.col(c) if isinstance(c, str) else c
    return F.right(s, F.lit(n))


def percent_fraction(c: Column | str) -> Column:
    """``'26.08%'`` to 0.2608: strip every ``%``, trim, read as double, divide by 100."""
    s = F.col(c) if isinstance(c, str) else c
    return F.trim(F.replace(s, F.lit("%"), F.lit(""))).try_cast("double") / F.lit(100.0)


def md5_lower64(c: Column | str) -> Column:
    """Low 64 bits of the MD5 digest as an unsigned number (``decimal(20,0)``)."""
    s = F.col(c) if isinstance(c, str) else c
    return F.conv(F.substring(F.md5(s), 17, 16), 16, 10).cast("decimal(20,0)")


def is_test_loan_id(c: Column | str) -> Column:
    """Ids that are NULL, five characters or shorter, or look like test records."""
    s = F.col(c) if isinstance(c, str) else c
    up = F.upper(s)
    return (
        s.isNull()
        | (F.length(s) <= 5)
        | up.startswith("DUMMY")
        | up.startswith("SAMP")
        | up.startswith("TES")
    )
