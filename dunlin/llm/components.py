"""Connected components of a link table, by alternating star steps.

Each step rewires links to the smallest neighbour, so long chains shrink fast
and only aggregates and joins are needed, however large a component is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.frames import stored


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % F.lit(1 << 30))).first())


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a``, ``b``); a component is named by its smallest node."""
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), name)
    before = _mark(links)
    while before[0]:
        both = links.unionAll(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select("b", "low").unionAll(low.select("a", "low")).toDF("a", "b")
        links = stored(small.where("a > b").distinct(), name)
        after = _mark(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select("b", "b").distinct().toDF("node", "component")
    )
