"""Semi-structured payloads.

Each payload is parsed once into a ``VARIANT`` value and every field is then
read by a typed, case-sensitive path, so a key that differs only by case
(``loan_id`` and ``loan_Id``) stays distinct and one bad field never nulls the
others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse(c: Column | str) -> Column:
    """Parse JSON text to a variant; NULL for NULL, empty or malformed text."""
    s = F.col(c) if isinstance(c, str) else c
    return F.try_parse_json(s)


def with_parsed(df: DataFrame, *keep: str, **texts: str) -> DataFrame:
    """``keep`` columns plus one variant column per JSON text column, parsed once per row.

    ``texts`` maps each new column to the text column it parses.  Spark
    substitutes a computed column into every filter that reads it, so a filter
    on two fields of a payload would parse the text once per path, and before
    any repartition that spreads the parsing.  Producing the variants through a
    one-row ``inline`` keeps them real columns: predicates on their fields stay
    above the parse, while predicates on the raw columns still reach the scan.
    """
    parsed = F.struct(*[parse(src).alias(name) for name, src in texts.items()])
    return df.select(*keep, F.inline(F.array(parsed)))


def is_object(text: Column | str, parsed: Column) -> Column:
    """True when ``text`` parsed and is a JSON object (not an array or scalar)."""
    s = F.col(text) if isinstance(text, str) else text
    return parsed.isNotNull() & s.rlike(r"^\s*\{")


def get(v: Column, path: str, dtype: str = "string") -> Column:
    """Typed value at ``path``; NULL when missing or not convertible."""
    return F.try_variant_get(v, path, dtype)


def first_filled(*cols: Column) -> Column:
    """First value that is neither NULL nor empty text."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])
