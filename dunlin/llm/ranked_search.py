"""Ranked lexical search: the best documents of a corpus for each query text.

1. Postings: one pass keeps, per document, which terms of the queries it holds
   and how often, with the corpus counts that the weights need.
2. Masks: within a block of documents, one bitmap per term of a query is turned
   into one mask of matched terms per document.  Equal masks form a group.  No
   document of a group can score above the sum of its terms' highest scores, so
   groups are opened from the highest such sum down, and a query is done when
   the next group cannot reach its last place.
3. Each task returns its best few documents per query, and the best of those
   win.  No document is left out of the counts or the search.

A term's part of a document's score grows with its occurrences and shrinks with
the document's length; all scores are integers, so equal ones tie exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.llm.frames import documents, map_rows, stored

# A-Z become a-z, and every other ASCII character but letters and digits ends a term.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


@dataclass(frozen=True)
class Search:
    top: int = 10
    # Queries are answered together until they hold this many different terms; each such round reads the corpus once.
    round_terms: int = 100_000
    # Documents and postings held at a time by a task.
    block_documents: int = 8192
    block_postings: int = 4_000_000


@dataclass
class Block:
    """Some documents with their postings, and the places of each term's postings."""

    doc_ids: list[int | None]
    documents: np.ndarray
    impacts: np.ndarray
    places: dict[int, tuple[int, int]]


@dataclass
class Best:
    """A query's highest (score, document) pairs so far, best first."""

    terms: np.ndarray
    weights: np.ndarray
    found: list[tuple[int, int | None]] = field(default_factory=list)


def terms(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _rank(pair: tuple[int, int | None]) -> tuple:
    """Higher scores first, then smaller ids, rows without an id last."""
    score, doc_id = pair
    return -score, doc_id is None, doc_id or 0


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with a term: its length, and which terms of the vocabulary it holds how often."""

    def rows(docs: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in docs:
            words = terms(text)
            if words:
                held = [(vocabulary[t], n) for t, n in Counter(words).items() if t in vocabulary]
                yield doc_id, len(words), [t for t, _ in held], [n for _, n in held]

    return map_rows(documents(docs), rows, "doc_id long, n long, terms array<int>, counts array<int>")


def _corpus_counts(postings: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Documents, their terms in all, and per term of the vocabulary the documents that hold it."""

    def rows(postings: Iterator[tuple]) -> Iterator[tuple]:
        holding, documents_, length = np.zeros(size, np.int64), 0, 0
        for n, held in postings:
            holding[held] += 1
            documents_, length = documents_ + 1, length + n
        yield -1, documents_
        yield -2, length
        yield from ((t, int(holding[t])) for t in np.flatnonzero(holding).tolist())

    counted = map_rows(postings.select("n", "terms"), rows, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r.term: r.n for r in counted.collect()}  # at most one row per term of the round
    return found.get(-1, 0), found.get(-2, 0), np.array([found.get(t, 0) for t in range(size)], np.int64)


def _blocks(postings: Iterator[tuple], documents_: int, length: int, s: Search) -> Iterator[Block]:
    def block(held: list[tuple]) -> Block:
        counts = np.concatenate([np.array(r[3], np.int64) for r in held])
        of = np.repeat(np.arange(len(held)), [len(r[3]) for r in held])
        shrink = np.array([8 * (10 + 90 * r[1] * documents_ // length) for r in held], np.int64)
        impacts = 1_000_000_000 * counts // (1000 * counts + shrink[of])
        term = np.concatenate([np.array(r[2], np.int64) for r in held])
        order = np.argsort(term, kind="stable")
        known, starts = np.unique(term[order], return_index=True)
        ends = np.r_[starts[1:], len(term)]
        places = dict(zip(known.tolist(), zip(starts.tolist(), ends.tolist(), strict=True), strict=True))
        return Block([r[0] for r in held], of[order], impacts[order], places)

    held, n = [], 0
    for row in postings:
        if row[2]:
            held.append(row)
            n += len(row[2])
        if len(held) >= s.block_documents or n >= s.block_postings:
            yield block(held)
            held, n = [], 0
    if held:
        yield block(held)


def search_block(block: Block, best: Best, top: int) -> None:
    """Add the block's documents that are among the ``top`` of a query, opening groups of equal masks by falling bound."""
    known = [(block.places[t], w) for t, w in zip(best.terms.tolist(), best.weights.tolist(), strict=True) if t in block.places]
    if not known:
        return
    bitmaps = np.zeros((len(known), len(block.doc_ids)), bool)
    for bitmap, ((a, b), _) in zip(bitmaps, known, strict=True):
        bitmap[block.documents[a:b]] = True
    highest = np.array([w * int(block.impacts[a:b].max()) for (a, b), w in known], np.int64)

    masks = np.ascontiguousarray(np.packbits(bitmaps, axis=0).T)
    _, first, group = np.unique(masks.view(f"V{masks.shape[1]}").ravel(), return_index=True, return_inverse=True)
    bounds = highest @ bitmaps[:, first]
    by_group = np.argsort(group, kind="stable")
    starts = np.r_[0, np.cumsum(np.bincount(group))]
    opened, order = 0, np.argsort(-bounds, kind="stable")
    step = 4 * top
    while opened < len(order):
        least = best.found[-1][0] if len(best.found) == top else 1
        now = order[opened : opened + step]
        now = now[bounds[now] >= least]  # an equal score may still win by its id
        if not len(now):
            break
        members = np.sort(np.concatenate([by_group[starts[g] : starts[g + 1]] for g in now]))
        scores = np.zeros(len(members), np.int64)
        for (a, b), w in known:
            held = block.documents[a:b]
            at = np.minimum(np.searchsorted(held, members), len(held) - 1)
            scores += np.where(held[at] == members, w * block.impacts[a:b][at], 0)
        good = np.flatnonzero(scores >= least)
        added = [(int(scores[i]), block.doc_ids[members[i]]) for i in good]
        best.found = sorted(best.found + added, key=_rank)[:top]
        opened, step = opened + len(now), 2 * step


def _rounds(queries: Iterable[tuple], s: Search) -> Iterator[tuple[list[tuple], dict[bytes, int]]]:
    """Queries with their terms as numbers, and the numbers of all terms of the round."""
    asked, vocabulary = [], {}
    for query, text in queries:
        numbers = [vocabulary.setdefault(t, len(vocabulary)) for t in dict.fromkeys(terms(text))]
        asked.append((*query, numbers))
        if len(vocabulary) >= s.round_terms:
            yield asked, vocabulary
            asked, vocabulary = [], {}
    if vocabulary:
        yield asked, vocabulary


def _answers(docs: DataFrame, asked: list[tuple], vocabulary: dict[bytes, int], s: Search) -> DataFrame:
    """Each task's best documents for the queries of one round."""
    postings = stored(_postings(docs, vocabulary), "query-postings")
    total, length, holding = _corpus_counts(postings, len(vocabulary))
    weights = np.array([weight(total, n) if n else 0 for n in holding.tolist()], np.int64)

    def rows(postings: Iterator[tuple]) -> Iterator[tuple]:
        best = []
        for *_, numbers in asked:
            useful = [t for t in numbers if weights[t] > 0]
            best.append(Best(np.array(useful, np.int64), weights[useful]))
        for block in _blocks(postings, total, length, s):
            for b in best:
                search_block(block, b, s.top)
        for (number, item_id, _), b in zip(asked, best, strict=True):
            yield from ((number, item_id, doc_id, score) for score, doc_id in b.found)

    return map_rows(postings, rows, "number long, item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, s: Search = Search()) -> DataFrame:
    """The ``top`` documents of ``docs`` for each row of ``items`` (item_id, text), with a score above 0.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII;
    only A-Z are lower-cased.  Equal scores are ranked by smaller doc_id, NULL last.
    NULL and empty texts have no terms: such documents are never found and such
    items find nothing.  Repeated documents each take a place, and repeated items
    are answered each for itself.
    """
    rows = documents(items, "item_id").toLocalIterator()
    queries = (((number, r.doc_id), r.text) for number, r in enumerate(rows))
    found = [_answers(docs, asked, vocabulary, s) for asked, vocabulary in _rounds(queries, s)]
    schema = "number long, item_id long, doc_id long, score long"
    every = reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)
    ranked = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = every.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= s.top)
    return best.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
