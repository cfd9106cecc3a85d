"""Pack documents into fixed-length token sequences with a grouping genetic algorithm.

Documents of equal length are interchangeable, so a packing is a list of bin
patterns (lengths that share a sequence) with multiplicities, made for the
histogram of lengths.  The histogram has at most ``capacity`` entries whatever
the size of the corpus; it is exact and covers every document.

Crossover injects whole well-filled bins of one parent, drops the bins of the
other that would use a document twice, and best-fits the displaced documents.
Spark tasks evolve islands with their own random streams; after each epoch
every island also receives the best packing of its neighbour.
"""

from __future__ import annotations

import json
import os
import random
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.llm.byte_bpe import ByteBpe
from dunlin.llm.frames import documents, map_rows, row_key, stored

Packing = list[tuple[tuple[int, ...], int]]


@dataclass(frozen=True)
class Evolution:
    capacity: int = 1024
    islands: int = 6
    epochs: int = 3
    generations: int = 12
    population: int = 6
    seed: int = 11
    # Documents of one length are ranked in this many parts, so a common length is not one task's work.
    rank_parts: int = 64


def best_fit(counts: dict[int, int], capacity: int) -> Packing:
    """Open a sequence with the longest document left and fill the room with the longest that fit, many at once."""
    left = Counter({k: n for k, n in counts.items() if n > 0})
    lengths = sorted(left)
    packing: Packing = []
    while lengths:
        room, uses = capacity, Counter()
        at = len(lengths)
        while at := bisect_right(lengths, room, hi=at):
            length = lengths[at - 1]
            fit = min(left[length], room // length)
            uses[length] = fit
            room -= fit * length
            at -= 1
        times = min(left[k] // n for k, n in uses.items())
        packing.append((tuple(uses.elements()), times))
        for k, n in uses.items():
            left[k] -= n * times
        lengths = [k for k in lengths if left[k]]
    return packing


def size(packing: Packing) -> int:
    return sum(times for _, times in packing)


def fitness(packing: Packing, capacity: int) -> tuple[int, float]:
    """Fewer sequences first; of equal packings, the one with fuller and emptier bins is easier to improve."""
    return size(packing), -sum(times * (sum(bin_) / capacity) ** 2 for bin_, times in packing)


def crossover(a: Packing, b: Packing, counts: dict[int, int], capacity: int, rng: random.Random) -> Packing:
    left = Counter(counts)
    child: Packing = []

    def take(bin_: tuple[int, ...], times: int) -> None:
        uses = Counter(bin_)
        times = min(times, *(left[k] // n for k, n in uses.items()))
        if times > 0:
            child.append((bin_, times))
            left.subtract({k: n * times for k, n in uses.items()})

    full = [x for x in b if sum(x[0]) == capacity]
    for bin_, times in rng.sample(full, len(full) // 2):
        take(bin_, times)
    for bin_, times in a:
        if sum(bin_) >= capacity - rng.randrange(3) and rng.random() < 0.95:
            take(bin_, times)
    # Displaced documents: a random share of the lengths opens its sequences first, which varies the pairs made.
    early = {k: n for k, n in left.items() if n > 0 and rng.random() < 0.3}
    for bin_, times in best_fit(early, capacity):
        if sum(bin_) == capacity:
            take(bin_, times)
    return child + best_fit(left, capacity)


def evolve(population: list[Packing], counts: dict[int, int], e: Evolution, seed: int) -> Packing:
    """The best packing after ``generations``; ends early at the lower bound."""
    rng = random.Random(seed)
    bound = -(-sum(k * n for k, n in counts.items()) // e.capacity)

    def rank(packing: Packing) -> tuple[int, float]:
        return fitness(packing, e.capacity)

    population = sorted(population, key=rank)
    for _ in range(e.generations):
        if size(population[0]) == bound:
            break
        parents = [rng.sample(population, 2) if len(population) > 1 else population * 2 for _ in range(e.population)]
        children = [crossover(a, b, counts, e.capacity, rng) for a, b in parents]
        population = sorted(population + children, key=rank)[: e.population]
    return population[0]


def pack_lengths(spark, counts: dict[int, int], e: Evolution = Evolution()) -> Packing:
    """Evolve islands in Spark tasks; between epochs each gets its neighbour's elite."""
    bound = -(-sum(k * n for k, n in counts.items()) // e.capacity)
    elites = [best_fit(counts, e.capacity)]
    for epoch in range(e.epochs):
        if not counts or min(map(size, elites)) == bound:
            break
        n = len(elites)
        start = [(i, json.dumps([elites[i % n], elites[(i + 1) % n]])) for i in range(e.islands)]

        def rows(islands: Iterator[tuple], epoch: int = epoch) -> Iterator[tuple]:
            for island, packings in islands:
                known = [[(tuple(b), t) for b, t in p] for p in json.loads(packings)]
                yield island, json.dumps(evolve(known, counts, e, e.seed + 1000 * epoch + island))

        islands = spark.createDataFrame(start, "island int, packings string").repartition(e.islands, "island")
        found = sorted(map_rows(islands, rows, "island int, packing string").collect())
        elites = [[(tuple(b), t) for b, t in json.loads(r.packing)] for r in found]
    return min(elites, key=lambda p: fitness(p, e.capacity))


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise whole texts, append ``end_id`` and cut only what is longer than ``capacity``; the first piece takes the odd length."""

    def rows(docs: Iterator[tuple]) -> Iterator[tuple]:
        bpe = ByteBpe(ranks_path)
        end = np.array([end_id], "<u4").tobytes()
        for doc_id, text, k1, k2 in docs:
            ids = memoryview(bpe.encode(text) + end)
            total = len(ids) // 4
            start, length = 0, total % capacity or capacity
            piece = 0
            while start < total:
                yield doc_id, k1, k2, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])
                start, length, piece = start + length, capacity, piece + 1

    schema = "doc_id long, k1 long, k2 long, piece int, start long, length long, ids_crc32 long"
    return map_rows(documents(docs).select("doc_id", "text", *row_key()), rows, schema)


def pack(docs: DataFrame, tokenizer_dir: str | None = None, end_id: int = 2, e: Evolution = Evolution()) -> DataFrame:
    """One row per piece of a document with its sequence and its place there.

    A NULL or empty text is one piece that holds only the end token.  Repeated
    rows are packed once each.  An empty table gives no rows.
    """
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = stored(token_pieces(docs, ranks_path, e.capacity, end_id), "token-pieces")
    pieces = pieces.withColumn("part", F.pmod("k1", F.lit(e.rank_parts)).cast("int"))
    # At most capacity x rank_parts counts reach the driver, whatever the size of the corpus.
    found = pieces.groupBy("length", "part").count().collect()
    table = np.zeros((e.capacity + 1, e.rank_parts), np.int64)
    for r in found:
        table[r["length"], r["part"]] = r["count"]
    counts = {k: int(n) for k, n in enumerate(table.sum(1)) if n}
    before = np.cumsum(table, 1) - table
    slots = _slots(pack_lengths(docs.sparkSession, counts, e))

    def rows(pieces: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, piece, start, length, crc, part, rank in pieces:
            firsts, uses, sequences, offsets = slots[length]
            slot = int(before[length, part]) + rank - 1
            at = bisect_right(firsts, slot) - 1
            copy, place = divmod(slot - firsts[at], uses[at])
            yield doc_id, piece, start, length, crc, sequences[at] + copy, offsets[at] + place * length

    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("k1", "k2", "piece")))
    return map_rows(
        ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"),
        rows,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def _slots(packing: Packing) -> dict[int, tuple[list[int], ...]]:
    """For each length, where its documents go by rank: first rank, places per sequence, first sequence, offset."""
    slots: dict[int, tuple[list[int], ...]] = {}
    taken: Counter = Counter()
    sequence = 0
    for bin_, times in packing:
        offset = 0
        for length, n in sorted(Counter(bin_).items(), reverse=True):
            firsts, uses, sequences, offsets = slots.setdefault(length, ([], [], [], []))
            firsts.append(taken[length])
            uses.append(n)
            sequences.append(sequence)
            offsets.append(offset)
            taken[length] += n * times
            offset += n * length
        sequence += times
    return slots
