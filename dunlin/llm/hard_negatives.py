"""Hard negatives for training pairs, by exact inner-product search with coordinate pruning.

Vectors lie in buckets of similar length, longest first.  A search with a lowest
useful score opens only the buckets whose longest vector can reach it.  Inside a
bucket, that score leaves a feasible range of values for each coordinate of a
unit vector; the sorted lists of the anchor's largest coordinates give the rows
in each range, and only rows in all of them are compared exactly.

A few buckets in a row form a shelf.  A task holds one shelf at a time while the
anchors that may find something there pass by one after another, so its memory
depends neither on the number of vectors nor on that of anchors.

The search runs twice: for the nearest rows of the anchor's own label, then for
rows of other labels that score a set share of each of those.  A bounded sample
of vectors sets the lowest useful score; since every sampled row is also a
candidate, it never excludes a row of the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.llm.frames import map_rows, stored

# Guards the feasible ranges against rounding.
SLACK = 1e-9
NO_BOUND = -(1 << 62)


@dataclass(frozen=True)
class Mining:
    positives: int = 5
    negatives: int = 5
    # A negative scores between these percentages of its positive.
    from_percent: int = 80
    to_percent: int = 100
    # Components are compared in this fixed point, so scores are whole numbers and ties are exact.
    scale: int = 256
    focus: int = 4
    bucket_rows: int = 4096
    shelf_buckets: int = 8
    # Anchors that one task prepares for their search.
    anchor_block: int = 512
    sample: int = 8192


@dataclass
class Bucket:
    """Vectors of similar length; equal ones of one label are a row with their smallest ids."""

    vectors: np.ndarray
    labels: np.ndarray
    ids: list[list[int]]

    def __post_init__(self) -> None:
        lengths = np.sqrt((self.vectors.astype(float) ** 2).sum(1))
        self.longest = float(lengths.max())
        self.units = self.vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.copies: dict[type, np.ndarray] = {np.int64: self.vectors}

    def sorted_list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows in the order of one coordinate, and its values in that order."""
        if coordinate not in self.lists:
            order = np.argsort(self.units[:, coordinate])
            self.lists[coordinate] = order, self.units[order, coordinate]
        return self.lists[coordinate]

    def candidates(self, anchor: np.ndarray, least: int, focus: int) -> np.ndarray:
        """Rows that may reach a score of ``least`` with the anchor."""
        length = float(np.sqrt((anchor.astype(float) ** 2).sum()))
        if least <= 0:
            return np.arange(len(self.ids))
        cosine = least / (length * self.longest) - SLACK if length * self.longest > 0 else 2.0
        if cosine > 1:
            return np.zeros(0, np.int64)
        unit = anchor / length
        met = np.zeros(len(self.ids), np.int8)
        coordinates = np.argsort(-np.abs(unit))[:focus].tolist()
        for c in coordinates:
            low, high = feasible(float(unit[c]), cosine)
            order, values = self.sorted_list(c)
            met[order[values.searchsorted(low - SLACK) : values.searchsorted(high + SLACK, side="right")]] += 1
        return np.flatnonzero(met == len(coordinates))

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Inner products of these rows with the anchor."""
        # Short and long floats hold whole numbers exactly up to 2**24 and 2**53, and multiply much faster than integers.
        greatest = self.longest * float(np.sqrt((anchor.astype(float) ** 2).sum()))
        kind = np.float32 if greatest < 2**23 else np.float64 if greatest < 2**52 else np.int64
        if kind not in self.copies:
            self.copies[kind] = self.vectors.astype(kind)
        vectors = self.copies[kind]
        anchor = anchor.astype(kind)
        # Multiplying all rows is faster than first copying many of them.
        found = (vectors @ anchor)[rows] if 8 * len(rows) > len(vectors) else vectors[rows] @ anchor
        return found.astype(np.int64)


def feasible(coordinate: float, cosine: float) -> tuple[float, float]:
    """The values one coordinate can take in unit vectors within an angle of a unit vector that has ``coordinate`` there."""
    spread = (max(1 - coordinate**2, 0) * max(1 - cosine**2, 0)) ** 0.5
    low = -1.0 if -coordinate >= cosine else coordinate * cosine - spread
    high = 1.0 if coordinate >= cosine else coordinate * cosine + spread
    return low, high


def _best(rows: np.ndarray, scores: np.ndarray, ids: list[list[int]], anchor_id: int, n: int) -> list[tuple[int, int]]:
    """The ``n`` best (score, id) pairs: higher scores first, then smaller ids; never the anchor itself."""
    if len(rows) > n + 1:  # one row may hold the anchor alone
        close = scores >= np.partition(scores, -n - 1)[-n - 1]
        rows, scores = rows[close], scores[close]
    pairs = [(-s, i) for r, s in zip(rows.tolist(), scores.tolist(), strict=True) for i in ids[r] if i != anchor_id]
    return [(-s, i) for s, i in sorted(pairs)[:n]]


def find(bucket: Bucket, anchor: tuple, m: Mining) -> Iterator[tuple[int | None, int, int]]:
    """(positive score, id, score) of the rows wanted by one anchor: (id, label, vector, [(positive score, lowest, highest)]).

    Without a positive score the search is for the anchor's own label, else for the others.
    """
    anchor_id, label, vector, ranges = anchor
    rows = bucket.candidates(vector, min(low for _, low, _ in ranges), m.focus)
    if not len(rows):
        return
    scores = bucket.scores(rows, vector)
    reached = scores >= min(low for _, low, _ in ranges)
    rows, scores = rows[reached], scores[reached]
    own = bucket.labels[rows] == label
    for positive, low, high in ranges:
        good = np.flatnonzero((own if positive is None else ~own) & (scores >= low) & (scores <= high))
        n = m.positives if positive is None else m.negatives
        yield from ((positive, i, s) for s, i in _best(rows[good], scores[good], bucket.ids, anchor_id, n))


def find_on_shelf(shelf: list[Bucket], anchor: tuple, m: Mining) -> Iterator[tuple[int | None, int, int]]:
    """Like :func:`find` for several buckets; what one of them yields raises the lowest useful score for the next."""
    anchor_id, label, vector, ranges = anchor
    best: dict[int | None, list[tuple[int, int]]] = {positive: [] for positive, _, _ in ranges}
    for bucket in shelf:
        for positive, i, score in find(bucket, (anchor_id, label, vector, ranges), m):
            best[positive].append((-score, i))
        for at, (positive, low, high) in enumerate(ranges):
            n = m.positives if positive is None else m.negatives
            best[positive] = sorted(best[positive])[:n]
            if len(best[positive]) == n:
                ranges[at] = positive, max(low, -best[positive][-1][0]), high
    yield from ((positive, i, -score) for positive, found in best.items() for score, i in found)


def _clean(vectors: DataFrame, is_anchor: Column | str, m: Mining) -> DataFrame:
    fixed = F.transform(F.col("embedding"), lambda x: F.floor(F.lit(float(m.scale)) * x.cast("double")).cast("long"))
    good = vectors.withColumn("anchor", F.expr(is_anchor) if isinstance(is_anchor, str) else is_anchor).where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    )
    rows = good.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), fixed.alias("vector"), "anchor").alias("row"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (usual["size"] if usual else 0))


def _buckets(rows: DataFrame, m: Mining) -> DataFrame:
    """Buckets of distinct vectors, cut from ranges of length."""
    # Of equal vectors with one label only the smallest ids can be among the best: one more than asked for, as an anchor skips itself.
    copies = Window.partitionBy("vector", "label").orderBy("vec_id")
    kept = rows.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= max(m.positives, m.negatives) + 1)
    distinct = kept.groupBy("vector", "label").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    distinct = stored(distinct.withColumn("length", F.sqrt(squares)), "mining-vectors")

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        first = TaskContext.get().partitionId() << 32
        for number in count():
            held = list(islice(rows, m.bucket_rows))
            if not held:
                break
            vectors, labels, ids, lengths = map(list, zip(*held, strict=True))
            yield first + number // m.shelf_buckets, max(lengths), np.array(vectors, "<i8").tobytes(), labels, ids

    by_length = distinct.repartitionByRange(F.desc("length"), F.xxhash64("vector")).sortWithinPartitions(F.desc("length"))
    cut_rows = map_rows(by_length.select("vector", "label", "ids", "length"), cut, "shelf long, longest double, vectors binary, labels array<long>, ids array<array<long>>")
    return stored(cut_rows, "length-buckets")


def _search(asked: DataFrame, buckets: DataFrame, sample: Bucket | None, m: Mining) -> DataFrame:
    """(anchor_id, positive_score, vec_id, score): the best rows of each opened shelf for anchors (vec_id, label, vector, wanted).

    ``wanted`` lists the scores of the anchor's positives; without it the positives are searched.
    """
    # One row per shelf of tens of thousands of vectors: its id and greatest length.
    heads = sorted(((r.longest, r.shelf) for r in buckets.groupBy("shelf").agg(F.max("longest").alias("longest")).collect()), reverse=True)
    lengths, keys = [-longest for longest, _ in heads], [key for _, key in heads]
    parts = -(-asked.count() // m.anchor_block) or 1

    def ranges(anchor_id: int, label: int, vector: np.ndarray, wanted: list[int] | None) -> list[tuple]:
        """The scores to look for; the sample's own finds raise the lowest one."""
        if wanted is None:
            out = [(None, NO_BOUND, -NO_BOUND)]
        else:
            out = [(s, -(-m.from_percent * s // 100), m.to_percent * s // 100) for s in wanted]
            out = [r for r in out if r[1] <= r[2]]
        if not out or sample is None:
            return out
        known: dict = {}
        for positive, _, score in find(sample, (anchor_id, label, vector, out), m):
            known.setdefault(positive, []).append(score)
        return [
            (p, min(known[p]) if len(known.get(p, ())) == (m.positives if p is None else m.negatives) else low, high)
            for p, low, high in out
        ]

    def open_shelves(anchors: Iterator[tuple]) -> Iterator[tuple]:
        for anchor_id, label, values, wanted in anchors:
            vector = np.array(values, np.int64)
            looked_for = ranges(anchor_id, label, vector, wanted)
            if looked_for:
                least, length = min(low for _, low, _ in looked_for), float(np.sqrt((vector.astype(float) ** 2).sum()))
                reach = len(keys) if least <= 0 else int(np.searchsorted(lengths, -(least / length) * (1 - SLACK), side="right"))
                for key in keys[:reach]:
                    yield key, vector.astype("<i8").tobytes(), [label], [[anchor_id]], [list(x) for x in looked_for]

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Each shelf's buckets come first, then its anchors."""
        shelf: list[Bucket] = []
        held = None
        for key, vectors, labels, ids, looked_for in rows:
            if key != held:
                held, shelf = key, []
            vectors = np.frombuffer(vectors, "<i8").reshape(len(ids), -1)
            if looked_for is None:
                shelf.append(Bucket(vectors, np.array(labels), ids))
            else:
                anchor_id = ids[0][0]
                yield from ((anchor_id, *found) for found in find_on_shelf(shelf, (anchor_id, labels[0], vectors[0], [tuple(x) for x in looked_for]), m))

    visits = map_rows(
        asked.select("vec_id", "label", "vector", "wanted").repartition(parts, "vec_id"), open_shelves,
        "shelf long, vectors binary, labels array<long>, ids array<array<long>>, ranges array<array<long>>",
    )
    held = buckets.select("shelf", "vectors", "labels", "ids", F.lit(None).cast("array<array<long>>").alias("ranges"))
    by_shelf = held.unionByName(visits).repartition(len(keys) or 1, "shelf").sortWithinPartitions("shelf", F.col("ranges").isNotNull())
    return map_rows(by_shelf, compare, "anchor_id long, positive_score long, vec_id long, score long")


def hard_negatives(vectors: DataFrame, is_anchor: Column | str, m: Mining = Mining()) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding, label) that ``is_anchor``: its positives, and hard negatives for each.

    Positives are the highest-scoring other rows of the anchor's label.  A
    positive's negatives are the highest-scoring rows of other labels that reach
    ``from_percent`` but not more than ``to_percent`` of its score.  Equal scores
    go to the smaller id, and where there are fewer rows, all are returned.

    Rows with a NULL id, label or vector, or with NULL or non-finite components,
    take no part, nor do those without the usual number of components.  Of rows
    that share an id, one counts.  Zero vectors score 0 with every row.
    """
    rows = stored(_clean(vectors, is_anchor, m), "mining-rows")
    buckets = _buckets(rows, m)
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(m.sample).collect()
    sample = Bucket(np.array([r.vector for r in drawn], np.int64), np.array([r.label for r in drawn]), [[r.vec_id] for r in drawn]) if drawn else None

    anchors = rows.where("anchor").select("vec_id", "label", "vector")
    found = _search(anchors.withColumn("wanted", F.lit(None).cast("array<long>")), buckets, sample, m)
    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    positives = found.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= m.positives)
    positives = stored(positives.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    wanted = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("wanted"))
    found = _search(anchors.join(wanted, "vec_id"), buckets, sample, m)
    hardest = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "vec_id")
    negatives = found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= m.negatives)
    return positives.join(negatives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
