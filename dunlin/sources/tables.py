"""Readers for the landed feeds.

Tables live as one Parquet dataset per feed under a root folder.  Reading with
the declared schema keeps types stable across files and lets Spark push filters
and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A landed feed lacks a declared column or carries another type."""


def validate(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and order its columns.

    Extra columns are dropped; a missing column or a column whose type cannot be
    cast safely to the declared type raises :class:`SchemaMismatch`.
    """
    declared = SCHEMAS[name]
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatch(f"{name}: missing column {f.name}")
        if have[f.name] == f.dataType:
            cols.append(F.col(f"`{f.name}`"))
        elif have[f.name].typeName() == f.dataType.typeName() or have[f.name].typeName() in (
            "integer", "long", "short", "decimal", "date", "string", "timestamp_ntz", "timestamp"
        ):
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        else:
            raise SchemaMismatch(f"{name}: column {f.name} is {have[f.name]}, expected {f.dataType}")
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, path: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read a landed feed in ``fmt`` (``parquet``, ``csv`` or ``json``) with the declared schema of ``name``.

    Hand-kept sheets often land as CSV with a header row; pass reader options
    such as ``header=True``.  Rows that do not fit the schema read as NULLs.
    """
    reader = spark.read.schema(SCHEMAS[name]).options(**options)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.option("mode", "PERMISSIVE").csv(path)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    raise ValueError(f"unknown feed format {fmt!r}")


class Tables:
    """Lazy access to all feeds under one root: ``Tables(spark, root).loans``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
