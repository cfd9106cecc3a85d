"""Remove every byte that lies in a long string found elsewhere in the corpus too.

Suffixes are never all gathered.  Every window of ``length`` bytes is led by the
smallest hash among its seeds, so equal windows have equal seeds at equal places
and only text around seeds that occur twice can repeat:

1. Cut each text into segments, the window starts that share a seed; count seeds.
2. Where all segments of a seed are the same string, all of it repeats.
3. Elsewhere, the distinct segments of a seed go into an enhanced suffix array
   (sorted suffixes with common-prefix lengths).  A stack scan walks its tree of
   common-prefix intervals and reports each maximal repeat, one whose occurrences
   differ on the left, with all its occurrences.
4. A seed with very many distinct segments is split by the windows themselves,
   so no task ever holds more than ``max_segments`` of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.frames import documents, map_rows, row_key, stored
from dunlin.llm.hashing import grams, mix, span_codes

POSITION = np.uint64((1 << 24) - 1)
# Texts are cut into blocks of this many window starts, which bounds memory and lets a position fit in 24 bits.
BLOCK = 1 << 22


@dataclass(frozen=True)
class Repeats:
    length: int = 200
    seed: int = 50
    max_segments: int = 2000
    # Bytes of segments sorted together in one suffix array.
    batch_bytes: int = 400_000


def segments(raw: bytes, r: Repeats) -> tuple[np.ndarray, ...]:
    """First and last window start, seed and content hash of every segment of ``raw``."""
    parts = [_segments(raw[at : at + BLOCK + r.length - 1], at, r) for at in range(0, max(len(raw) - r.length + 1, 0), BLOCK)]
    return tuple(map(np.concatenate, zip(*parts, strict=True))) if parts else (np.zeros(0, np.int64),) * 4


def _segments(raw: bytes, offset: int, r: Repeats) -> tuple[np.ndarray, ...]:
    at = grams(raw)
    n = len(raw) - r.seed + 1
    seeds = np.zeros(n, np.uint64)
    for i in [*range(0, r.seed - 8, 8), r.seed - 8]:
        seeds = seeds * np.uint64(0xD6E8FEB86659FD93) + (at[i : i + n] ^ (at[i : i + n] >> np.uint64(29)))
    seeds = mix(seeds)
    lowest = (seeds & ~POSITION) | np.arange(n, dtype=np.uint64)  # the leftmost of equal seeds wins
    span, reach = r.length - r.seed + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    firsts = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
    lasts = np.r_[firsts[1:] - 1, len(lowest) - 1]
    places = (lowest[firsts] & POSITION).astype(np.int64)
    content = mix(span_codes(raw, firsts, lasts + r.length) + (places - firsts).astype(np.uint64))
    return firsts + offset, lasts + offset, seeds[places].view(np.int64), content.view(np.int64)


def maximal_repeats(strings: list[bytes], groups: list[int], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """(repeat length, occurrences as (string, position)) of every maximal repeat of at least ``length`` bytes.

    Only strings of one group are compared.  What stands before a string is unknown and counts as different.
    """
    width = max(map(len, strings))
    text = np.frombuffer(b"".join(strings) + bytes(width), np.uint8)
    sizes = np.array([len(s) for s in strings])
    ends = np.cumsum(sizes)
    counts = np.maximum(sizes - length + 1, 0)
    of = np.repeat(np.arange(len(strings)), counts)
    places = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    if len(of) < 2:
        return
    starts = ends[of] - sizes[of] + places
    rest = sizes[of] - places
    suffixes = np.zeros((len(of), width + 4), np.uint8)
    suffixes[:, :4] = np.array(groups, ">u4")[of].view(np.uint8).reshape(-1, 4)
    suffixes[:, 4:] = np.lib.stride_tricks.sliding_window_view(text, width)[starts]
    suffixes[:, 4:][np.arange(width) >= rest[:, None]] = 0
    order = np.argsort(suffixes.view(f"S{width + 4}").ravel(), kind="stable")
    suffixes = suffixes[order]
    differ = suffixes[1:] != suffixes[:-1]
    common = np.where(differ.any(1), differ.argmax(1) - 4, width)
    common = np.minimum(common, np.minimum(rest[order][1:], rest[order][:-1]))
    before = np.where(places[order] > 0, text[starts[order] - 1].astype(np.int64), -1 - np.arange(len(order)))
    changes = np.r_[0, np.cumsum(before[1:] != before[:-1])]
    found_of, found_at = of[order], places[order]

    stack: list[tuple[int, int]] = []  # (common prefix, first suffix) of the open intervals
    for i, depth in enumerate([*common.tolist(), 0], 1):  # suffixes i - 1 and i share ``depth`` bytes
        first = i - 1
        while stack and stack[-1][0] > depth:
            shared, first = stack.pop()
            if changes[i - 1] > changes[first]:
                yield shared, list(zip(found_of[first:i].tolist(), found_at[first:i].tolist(), strict=True))
        if depth >= length and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def _runs(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` (end exclusive) joined where they touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


SPANS = "spans array<struct<start:int,end:int>>"


def _as_structs(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    return [{"start": a, "end": b} for a, b in spans]


def _by_suffix_array(strings: DataFrame, r: Repeats) -> DataFrame:
    """Repeated spans of each distinct segment, compared within its seed; whole seeds are sorted together in batches."""

    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        held: list[tuple] = []
        size = 0
        for row in found:
            if size > r.batch_bytes and row[0] != held[-1][0]:
                yield from solved(held)
                held, size = [], 0
            held.append(row)
            size += len(row[2])
        if held:
            yield from solved(held)

    def solved(held: list[tuple]) -> Iterator[tuple]:
        groups = np.unique([h[0] for h in held], return_inverse=True)[1].tolist()
        spans: list[list[tuple[int, int]]] = [[] for _ in held]
        for size, places in maximal_repeats([h[2] for h in held], groups, r.length):
            for i, at in places:
                spans[i].append((at, at + size))
        for (seed, content, _), own in zip(held, spans, strict=True):
            if own:
                yield seed, content, _as_structs(_runs(own))

    by_seed = strings.repartition("seed").sortWithinPartitions("seed")
    return map_rows(by_seed.select("seed", "content", "string"), rows, f"seed long, content long, {SPANS}")


def _by_windows(strings: DataFrame, r: Repeats) -> DataFrame:
    """The same for seeds with too many distinct segments for one task: windows are counted by their hash."""

    def windows(found: Iterator[tuple]) -> Iterator[tuple]:
        for seed, content, string in found:
            starts = np.arange(len(string) - r.length + 1)
            codes = span_codes(string, starts, starts + r.length).view(np.int64)
            yield from ((seed, content, at, code) for at, code in enumerate(codes.tolist()))

    every = map_rows(strings.select("seed", "content", "string"), windows, "seed long, content long, at int, code long")
    again = every.groupBy("seed", "code").count().where("count > 1")
    spans = every.join(again, ["seed", "code"], "left_semi")
    return spans.groupBy("seed", "content").agg(
        F.collect_list(F.struct(F.col("at").alias("start"), (F.col("at") + r.length).cast("int").alias("end"))).alias("spans")
    )


def remove_repeats(docs: DataFrame, r: Repeats = Repeats()) -> DataFrame:
    """One row per document: its size, the removed spans (byte positions, end exclusive) and the bytes that remain.

    Strings that occur twice in one document, or in repeated rows, count as
    repeated.  Texts shorter than ``length``, NULL and empty ones stay whole.
    """
    keyed = documents(docs).select("doc_id", "text", *row_key())

    def cut(docs: Iterator[tuple]) -> Iterator[tuple]:
        for k1, k2, text in docs:
            first, last, seed, content = segments(text.encode("utf-8", "surrogatepass"), r)
            yield k1, k2, first.tolist(), last.tolist(), seed.tolist(), content.tolist()

    schema = "k1 long, k2 long, first array<int>, last array<int>, seed array<long>, content array<long>"
    found = stored(map_rows(keyed.where(F.octet_length("text") >= r.length).select("k1", "k2", "text"), cut, schema), "segments")
    repeated = found.select(F.explode("seed").alias("seed")).groupBy("seed").count().where("count > 1").select("seed")
    each = found.select("k1", "k2", F.inline(F.arrays_zip("first", "last", "seed", "content")))
    each = stored(each.join(repeated, "seed", "left_semi"), "repeated-seeds")

    distinct = stored(each.groupBy("seed", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("k1", "k2", "first", "last")).alias("of")
    ), "distinct-segments")
    per_seed = distinct.groupBy("seed").agg(F.count("*").alias("kinds")).where("kinds > 1")
    mixed = distinct.join(per_seed, "seed")
    places = mixed.groupBy("of.k1", "of.k2").agg(F.collect_list(F.struct("seed", "content", "kinds", "of.first", "of.last")).alias("places"))

    def strings(docs: Iterator[tuple]) -> Iterator[tuple]:
        for text, places in docs:
            raw = text.encode("utf-8", "surrogatepass")
            for p in places:
                yield p["seed"], p["content"], p["kinds"], raw[p["first"] : p["last"] + r.length]

    texts = keyed.join(places, ["k1", "k2"]).dropDuplicates(["k1", "k2"]).select("text", "places")
    pieces = stored(map_rows(texts, strings, "seed long, content long, kinds long, string binary"), "segment-strings")
    partly = _by_suffix_array(pieces.where(F.col("kinds") <= r.max_segments), r).unionByName(
        _by_windows(pieces.where(F.col("kinds") > r.max_segments), r)
    )

    whole = distinct.where("copies > 1").select("seed", "content", F.lit(True).alias("whole"))
    spans = whole.join(partly, ["seed", "content"], "full")
    gone = each.join(spans, ["seed", "content"]).select("k1", "k2", F.when(
        F.col("whole"), F.array(F.struct(F.col("first").alias("start"), (F.col("last") + r.length).cast("int").alias("end")))
    ).otherwise(F.transform("spans", lambda s: F.struct(
        (s["start"] + F.col("first")).cast("int").alias("start"), (s["end"] + F.col("first")).cast("int").alias("end")
    ))).alias("spans"))
    gone = gone.groupBy("k1", "k2").agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"))

    def remove(docs: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, spans in docs:
            raw = text.encode("utf-8", "surrogatepass")
            runs = _runs([(s["start"], s["end"]) for s in spans or ()])
            edges = [0, *(x for run in runs for x in run), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            yield doc_id, len(raw), _as_structs(runs), kept

    joined = keyed.join(gone, ["k1", "k2"], "left").select("doc_id", "text", "spans")
    return map_rows(joined, remove, f"doc_id long, n_bytes long, {SPANS}, kept binary")
