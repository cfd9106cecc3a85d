"""Exact Jaccard self-join on word shingles through a token-group matrix.

Documents with equal shingle sets are one set.  A set of ``n`` shingles can only
reach the threshold with sets that share some of its rarest
``n - ceil(threshold * n) + 1`` shingles, so only those are tokens here.

Tokens are numbered so that rarer ones come first.  Two bounds on what two sets
can share end most pairs: what comes before their first common token is in one
set only, and so are the tokens that only one set has, up to where the tokens of
the other end.  Past that end the other set may hold the same shingle unseen.

1. Group: under each token, sets are compared with the one that has the fewest
   tokens of its own; links found this way gather similar sets into groups.
2. Matrix: a cell per token and group keeps the union of the shingles of the
   group's members with that token, as a bitmap.  A set's bits outside the union
   are shingles that it shares with none of them, which bounds the overlap.
3. Open: only cells that may reach the threshold are compared member by member.

"Rarest" needs any order that is the same for all sets.  Shingles common in a
sample of documents go last; the sample changes the work, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.llm.components import components
from dunlin.llm.frames import Scratch, documents, map_rows, row_key
from dunlin.llm.hashing import mix, shingles


@dataclass(frozen=True)
class JaccardJoin:
    shingle_words: int = 4
    # Two sets link when 100 * intersection >= percent * union.
    percent: int = 85
    # Documents sampled for common shingles, and the sampled documents that make one common.
    order_sample: int = 10_000
    common_in: int = 3
    # Longs in the bitmap of a set's shingles; a fuller bitmap bounds less, but never too much.
    bitmap_longs: int = 16
    # Tokens before each token that are looked at to skip a pair already found there.
    tokens_before: int = 4


def _common_shingles(docs: DataFrame, j: JaccardJoin) -> np.ndarray:
    """Shingles common in a bounded sample: at most order_sample documents, a few MB."""
    share = int(1_000_000 * min(1.0, j.order_sample / max(docs.count(), 1)))
    sample = docs.where(F.pmod(F.xxhash64("k1", F.lit(3)), F.lit(1_000_000)) < share)

    def rows(docs: Iterator[tuple]) -> Iterator[tuple]:
        for (text,) in docs:
            yield from ((x,) for x in shingles(text, j.shingle_words).view(np.int64).tolist())

    found = map_rows(sample.select("text"), rows, "token long").groupBy("token").count().where(F.col("count") >= j.common_in)
    return np.sort(np.array([r.token for r in found.select("token").toLocalIterator()], np.int64).view(np.uint64))


def _token_sets(docs: DataFrame, j: JaccardJoin) -> DataFrame:
    """Per row: the identity and size of its shingle set, and the set's rarest shingles in order (common ones are not negative)."""
    common = _common_shingles(docs, j)

    def rows(docs: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, k1, k2 in docs:
            found = shingles(text, j.shingle_words)
            n = len(found)
            least = -(-j.percent * n // 100)
            keep = min(n, n - least + 1)
            tokens = ~(found >> np.uint64(1)).view(np.int64)
            if len(common):
                at = np.minimum(np.searchsorted(common, found), len(common) - 1)
                tokens = np.where(common[at] == found, ~tokens, tokens)
            rare = np.sort(tokens)[:keep]
            identity = int(mix(np.array([mix(found).sum() + np.uint64(n)], np.uint64)).view(np.int64)[0])
            held = np.zeros(64 * j.bitmap_longs, np.uint8)
            held[found % np.uint64(len(held))] = 1
            yield doc_id, k1, k2, identity, n, rare.tolist(), np.packbits(held).view(np.int64).tolist()

    schema = "doc_id long, k1 long, k2 long, set_id long, n long, tokens array<long>, bits array<long>"
    return map_rows(docs.select("doc_id", "text", "k1", "k2"), rows, schema)


def _links(pairs: DataFrame, texts: DataFrame, j: JaccardJoin) -> DataFrame:
    """The pairs of set ids (``a``, ``b``) that reach the threshold, from the shingles of their whole texts."""
    left, right = texts.toDF("a", "left"), texts.toDF("b", "right")

    def rows(pairs: Iterator[tuple]) -> Iterator[tuple]:
        for a, b, left, right in pairs:
            x, y = shingles(left, j.shingle_words), shingles(right, j.shingle_words)
            same = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            if 100 * same >= j.percent * (len(x) + len(y) - same):
                yield a, b

    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return map_rows(joined, rows, "a long, b long")


def _overlap_reaches(most: Column, j: JaccardJoin) -> Column:
    """Whether sets of ``n`` and ``m`` shingles that share at most so many can reach the threshold."""
    return 100 * most >= j.percent * (F.col("n") + F.col("m") - most)


def _may_link(j: JaccardJoin, first_end: str = "other_end", last_end: str = "other_end") -> Column:
    """Whether a set can reach the threshold with others, whose tokens end between ``first_end`` and ``last_end``.

    ``reach`` only holds for the set whose tokens end first; ``left`` holds at the first common token.
    """
    reach = (
        F.when(F.col("end") <= F.col(first_end), F.col("reach"))
        .when(F.col("end") > F.col(last_end), F.col("other_reach"))
        .otherwise(F.greatest("reach", "other_reach"))
    )
    return _overlap_reaches(F.least(reach, "left", "other_left"), j)


def _outside(bits: str, others: str, j: JaccardJoin) -> Column:
    """How many shingles at least are in one bitmap's set and not in the other's."""
    each = (F.bit_count(F.col(bits)[i].bitwiseAND(F.bitwise_not(F.col(others)[i]))) for i in range(j.bitmap_longs))
    return reduce(Column.__add__, each)


def _open_pairs(grouped: DataFrame, j: JaccardJoin, scratch: Scratch) -> DataFrame:
    """Pairs of sets (``a``, ``b``) of different groups that may link, found through the cells of the matrix."""
    union = F.array(*(F.bit_or(F.col("bits")[i]) for i in range(j.bitmap_longs)))
    # No column is ever NULL. Said here, both sides of the join below read the same rows, which are then shuffled once.
    dealt = grouped.where(reduce(Column.__and__, (F.col(c).isNotNull() for c in grouped.columns))).repartition("token")
    cells = dealt.groupBy("token", F.col("group").alias("other")).agg(
        F.max("set_id").alias("last"), F.min("n").alias("m"), F.max("reach").alias("other_reach"), F.max("left").alias("other_left"),
        F.min("end").alias("first_end"), F.max("end").alias("last_end"), union.alias("union"),
        F.min("before").alias("other_before"), F.max("before").alias("last_before"),
    )
    # Every member of the cell was already met at an earlier token.
    met = (F.col("other_before") == F.col("last_before")) & F.arrays_overlap("before", "other_before")
    opened = (
        dealt.join(cells, "token")
        .where((F.col("group") != F.col("other")) & (F.col("set_id") < F.col("last")) & _may_link(j, "first_end", "last_end"))
        .where(~met & _overlap_reaches(F.col("n") - _outside("bits", "union", j), j))
        .select("token", "other", F.col("set_id").alias("a"), "n", "reach", "left", "end", "bits", "before")
    )
    # Few sets are left for a cell, so the shuffle that found them can go before all members are dealt out by cell.
    opened = scratch.keep(opened, "opened-cells")
    scratch.drop()
    members = grouped.select(
        "token", "group", F.col("set_id").alias("b"), F.col("n").alias("m"),
        F.col("reach").alias("other_reach"), F.col("left").alias("other_left"), F.col("end").alias("other_end"),
        F.col("bits").alias("other_bits"), F.col("before").alias("other_before"),
    )
    # The first token that two sets share has no shared token before it, so no pair is lost.
    return (
        opened.join(members, "token")
        .where((F.col("group") == F.col("other")) & ~F.arrays_overlap("before", "other_before"))
        .where((F.col("a") < F.col("b")) & _may_link(j))
        .where(_overlap_reaches(F.col("n") - _outside("bits", "other_bits", j), j))
        .where(_overlap_reaches(F.col("m") - _outside("other_bits", "bits", j), j))
        .select("a", "b").distinct()
    )


def _shared_tokens(found: DataFrame, scratch: Scratch) -> DataFrame:
    """Tokens that several sets have, a row per set.

    ``left`` counts the set's shingles from the token on, ``end`` is its last token, and ``reach`` is its size
    without the tokens that no other set has.
    """
    each = found.where("n > 0").select(F.posexplode("tokens").alias("at", "token"), "set_id", "n")
    several = each.groupBy("token").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low != high")
    shared = each.join(several.select("token"), "token").select("token", "set_id", (F.col("n") - F.col("at")).alias("left")).distinct()
    shared = scratch.keep(shared, "shared-tokens")
    sizes = found.where("n > 0").groupBy("set_id").agg(
        F.min("n").alias("n"), F.min(F.size("tokens")).alias("held"), F.min(F.element_at("tokens", -1)).alias("end")
    )
    reach = shared.groupBy("set_id").agg(F.count("*").alias("shared")).join(sizes, "set_id").select(
        "set_id", "n", "end", (F.col("n") - F.col("held") + F.col("shared")).alias("reach")
    )
    reaching = scratch.keep(shared.join(reach, "set_id"), "reaching-tokens")
    scratch.drop("shared-tokens")
    return reaching


def similar_groups(docs: DataFrame, j: JaccardJoin = JaccardJoin()) -> DataFrame:
    """One row per document: its row key, shingle count and ``group``, shared by all documents linked to it.

    NULL and empty texts have no shingles and link with nothing: their group is NULL.
    Repeated rows and other texts with equal shingle sets are in one group.
    """
    keyed = documents(docs).select("doc_id", "text", *row_key())
    scratch = Scratch(docs.sparkSession)
    found = scratch.keep(_token_sets(keyed, j), "shingle-tokens")
    shared = _shared_tokens(found, scratch)
    first = shared.groupBy("token").agg(F.min(F.struct(F.col("n") - F.col("reach"), "set_id", "n", "reach", "left", "end")).alias("first"))
    first = first.select(
        "token", F.col("first.set_id").alias("b"), F.col("first.n").alias("m"), F.col("first.reach").alias("other_reach"),
        F.col("first.left").alias("other_left"), F.col("first.end").alias("other_end"),
    )
    near = (
        shared.join(first, "token")
        .where((F.col("set_id") != F.col("b")) & _may_link(j))
        .select(F.col("set_id").alias("a"), "b").distinct()
    )

    # One whole text for each set that may still link; texts compress, their shingle hashes would not.
    wanted = found.groupBy("set_id").agg(F.min(F.struct("k1", "k2")).alias("of")).join(shared.select("set_id").distinct(), "set_id", "left_semi")
    texts = keyed.join(wanted.select("set_id", "of.k1", "of.k2"), ["k1", "k2"]).dropDuplicates(["k1", "k2"])
    near = scratch.keep(near, "near-pairs")
    texts = scratch.keep(texts.select("set_id", "text"), "candidate-texts")
    scratch.drop()
    links = scratch.keep(_links(near, texts, j), "near-links")
    scratch.drop()
    groups = components(links, "near-groups")

    grouped = shared.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "token", "set_id", "n", "reach", "left", "end", F.coalesce("component", "set_id").alias("group")
    )
    mixed = grouped.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    bits = found.groupBy("set_id").agg(F.any_value("bits").alias("bits"))
    before = Window.partitionBy("set_id").orderBy("token").rowsBetween(-j.tokens_before, -1)
    grouped = grouped.join(mixed.select("token"), "token", "left_semi").join(bits, "set_id")
    grouped = scratch.keep(grouped.withColumn("before", F.collect_list("token").over(before)), "open-tokens")
    scratch.drop("reaching-tokens")
    pairs = _open_pairs(grouped, j, scratch).join(near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    pairs = scratch.keep(pairs, "open-pairs")
    scratch.drop("open-tokens", "opened-cells", "near-pairs")
    every = components(links.unionAll(_links(pairs, texts, j)), "similar-groups")
    scratch.drop("open-pairs", "near-links", "candidate-texts")
    return found.join(every, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "k1", "k2", "n", F.when(F.col("n") > 0, F.coalesce("component", "set_id")).alias("group")
    )
