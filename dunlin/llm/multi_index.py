"""Approximate nearest neighbours by inner product with an inverted multi-index.

The two halves of a vector are quantised separately, so K centroids per half make
K x K cells.  A query walks centroid pairs from the nearest outwards with a heap
until its cells hold a share of all rows, and every vector in those cells is
ranked by its exact inner product.  The share is set on a bounded sample, where
brute force tells how far the walk must go for the wanted recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.llm.frames import map_rows, stored


@dataclass(frozen=True)
class MultiIndex:
    neighbours: int = 20
    centroids: int = 32
    recall: float = 0.97
    # The codebooks and the length of the walk are fitted on this many vectors and queries.
    sample: int = 16_000
    sample_queries: int = 300
    # Rows and queries compared in one go.
    row_block: int = 8192
    query_block: int = 512
    seed: int = 5


def _codebook(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(12):
        nearest = _nearest(x, centres)
        for i in range(len(centres)):
            own = nearest == i
            if own.any():
                centres[i] = x[own].mean(0)
    return centres


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(1) - 2 * x @ centres.T).argmin(1)


def cells_of(x: np.ndarray, books: list[np.ndarray]) -> np.ndarray:
    half = books[0].shape[1]
    return _nearest(x[:, :half], books[0]) * len(books[1]) + _nearest(x[:, half:], books[1])


def walk(query: np.ndarray, books: list[np.ndarray]) -> Iterator[int]:
    """Cells by the summed distance of their two centroids, nearest first (the multi-sequence walk)."""
    half = books[0].shape[1]
    sides = [((book - part) ** 2).sum(1) for book, part in zip(books, (query[:half], query[half:]), strict=True)]
    orders = [np.argsort(d, kind="stable").tolist() for d in sides]
    sorted_sides = [np.sort(d).tolist() for d in sides]
    heap, reached = [(sorted_sides[0][0] + sorted_sides[1][0], 0, 0)], [0] * len(orders[0])
    while heap:
        _, i, j = heapq.heappop(heap)
        yield orders[0][i] * len(orders[1]) + orders[1][j]
        reached[i] = j + 1
        for a, b in ((i + 1, j), (i, j + 1)):  # a pair enters once both pairs before it have left
            if a < len(orders[0]) and b < len(orders[1]) and reached[a] == b and (a == 0 or reached[a - 1] > b):
                heapq.heappush(heap, (sorted_sides[0][a] + sorted_sides[1][b], a, b))


def visited(query: np.ndarray, books: list[np.ndarray], counts: np.ndarray, least: float) -> np.ndarray:
    """Which cells the walk opens until they hold ``least`` rows."""
    opened, held = np.zeros(len(counts), bool), 0
    for cell in walk(query, books):
        opened[cell] = True
        held += counts[cell]
        if held >= least:
            break
    return opened


def _share_to_visit(x: np.ndarray, books: list[np.ndarray], m: MultiIndex) -> float:
    """Share of rows that the walk must pass to meet ``recall`` of the sample's true neighbours."""
    queries = np.arange(min(m.sample_queries, len(x)))
    cells = cells_of(x, books)
    counts = np.bincount(cells, minlength=len(books[0]) * len(books[1]))
    needed = []
    for q in queries:
        scores = x @ x[q]
        scores[q] = -np.inf
        best = np.argsort(-scores)[: min(m.neighbours, len(x) - 1)]
        passed = np.zeros(len(counts))
        order = np.fromiter(walk(x[q], books), np.int64)
        passed[order] = np.cumsum(counts[order])
        needed.extend(passed[cells[best]] / len(x))
    return float(np.quantile(needed, m.recall)) if needed else 1.0


def _top(scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores and of all that tie with the last."""
    if len(scores) <= n:
        return np.flatnonzero(scores > -np.inf)
    return np.flatnonzero(scores >= max(np.partition(scores, -n)[-n], np.finfo(float).min))


def nearest(vectors: DataFrame, is_query: Column | str, m: MultiIndex = MultiIndex()) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that ``is_query``: its nearest other rows by inner product.

    Vectors that are NULL, all zero or hold NULL or non-finite components take no
    part, nor do those without the usual number of components.  Ties go to the
    smaller id.  Equal vectors are compared once and then stand for all their ids.
    """
    good = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    ).where(
        "vec_id IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    )
    usual = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else 2
    good = good.where(F.size("embedding") == size)
    # Of equal vectors only the smallest ids can be among the nearest: one more than asked for, as a query skips itself.
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    kept = good.distinct().withColumn("n", F.row_number().over(by_vector)).where(F.col("n") <= m.neighbours + 1)
    distinct = stored(kept.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")

    rows_total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("embedding")).limit(m.sample).select("embedding").collect()
    x = np.array([r.embedding for r in sample]).reshape(-1, size)
    rng = np.random.default_rng(m.seed)
    half = size // 2
    k = max(1, min(m.centroids, len(x) // 8))
    books = [_codebook(part, k, rng) if len(x) else np.zeros((1, part.shape[1])) for part in (x[:, :half], x[:, half:])]
    least = _share_to_visit(x, books, m) * rows_total
    n_blocks = -(-rows_total // m.row_block) or 1

    def pack(groups: Iterator[tuple]) -> Iterator[tuple]:
        for block, members in groups:
            data = np.array([r["embedding"] for r in members])
            cells = cells_of(data, books)
            order = np.argsort(cells, kind="stable")
            yield block, [members[i]["ids"] for i in order], data[order].tobytes(), cells[order].tolist()

    members = distinct.withColumn("block", F.pmod(F.xxhash64("embedding"), F.lit(n_blocks)))
    blocks = members.groupBy("block").agg(F.collect_list(F.struct("ids", "embedding")).alias("members"))
    blocks = stored(map_rows(blocks, pack, "block long, ids array<array<long>>, data binary, cells array<int>"), "vector-blocks")
    counts = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for r in blocks.select(F.explode("cells").alias("cell")).groupBy("cell").count().collect():
        counts[r["cell"]] = r["count"]

    def open_cells(queries: Iterator[tuple]) -> Iterator[tuple]:
        for part, members in queries:
            data = np.array([r["embedding"] for r in members])
            opened = np.array([visited(q, books, counts, least) for q in data])
            yield part, [r["vec_id"] for r in members], data.tobytes(), np.packbits(opened, axis=1).tobytes()

    asked = good.where(is_query).dropDuplicates(["vec_id"])
    n_parts = -(-asked.count() // m.query_block) or 1
    asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(n_parts)))
    asked = asked.groupBy("part").agg(F.collect_list(F.struct("vec_id", "embedding")).alias("members"))
    asked = stored(map_rows(asked, open_cells, "part long, query_ids array<long>, queries binary, opened binary"), "query-blocks")

    def compare(pairs: Iterator[tuple]) -> Iterator[tuple]:
        for ids, data, cells, query_ids, queries, opened in pairs:
            rows = np.frombuffer(data).reshape(-1, size)
            q = np.frombuffer(queries).reshape(-1, size)
            opens = np.unpackbits(np.frombuffer(opened, np.uint8).reshape(len(q), -1), axis=1).astype(bool)
            scores = np.full((len(q), len(rows)), -np.inf)
            edges = np.flatnonzero(np.r_[True, np.diff(cells) != 0, True])
            for a, b in zip(edges, edges[1:], strict=False):
                who = np.flatnonzero(opens[:, cells[a]])
                scores[who, a:b] = q[who] @ rows[a:b].T
            for query, vector, own in zip(query_ids, q, scores, strict=True):
                for at in _top(own, m.neighbours + 1).tolist():
                    score = float(np.dot(rows[at], vector))  # one order of summing, so equal products tie
                    yield from ((query, v, score) for v in ids[at] if v != query)

    each = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)).cast("array<long>")))
    pairs = blocks.join(each, "block").select("ids", "data", "cells", "query_ids", "queries", "opened")
    found = map_rows(pairs, compare, "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= m.neighbours).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"
    )
