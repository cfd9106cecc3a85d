"""Drop lines that follow a template recurring across documents.

Lines are parsed like log messages by a tree of fixed depth: token count, then
the leading tokens.  Under a leaf the rest of the line is cut into fields, and a
template leaves one field open (numbers are open everywhere), so ``Posted by Ann
on 3 May`` and ``Posted by Bo on 9 May`` share one.

How many documents must carry a template depends on how much it says.  Two are
enough for a long passage, word for word.  Sentences of a few words fit a template
with an open field by chance, the more the larger the corpus, so there a share of
all documents is needed too.

Copies of a document repeat all its lines and are not boilerplate.  Near copies
are therefore grouped, and enough groups must carry a template.  Each document has
several keys made of many smallest shingle hashes: near copies have a key in common,
while documents that only share a passage hardly ever do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.components import components
from dunlin.llm.frames import documents, map_rows, row_key, stored
from dunlin.llm.hashing import grams, mix, text_hash, word_spans

DIGIT = re.compile(r"[0-9]")
OPEN = "<*>"
USUAL, LONG, SHORT = range(3)
# Keys of a document, and the smallest hashes in each.
KEYS, HASHES = 8, 6
_ORDERS = mix(np.arange(1, KEYS * HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@dataclass(frozen=True)
class TemplateRules:
    leading_tokens: int = 2
    fields: int = 3
    # Distinct documents that must carry a template; near copies count as one.
    min_documents: int = 8
    # The same for lines of more than so many tokens that are equal word for word.
    long_tokens: int = 50
    min_long_documents: int = 2
    # Lines of fewer tokens need this share of all documents too if a field is open.
    short_tokens: int = 6
    min_short_share: float = 0.001


def templates(line: str, rules: TemplateRules = TemplateRules()) -> list[int]:
    """Hashes of the templates that ``line`` follows: numbers open, one more field open, and long lines as they are.

    The last two bits tell which documents are enough: ``USUAL``, ``LONG`` or ``SHORT``.
    """
    tokens = line.split()
    n, lead = len(tokens), min(rules.leading_tokens, len(tokens) - 1)
    found = [_template(" ".join(tokens), LONG)] if n > rules.long_tokens else []
    if DIGIT.search(line):
        tokens = [OPEN if DIGIT.search(t) else t for t in tokens]
    leaf = f"{n} {' '.join(tokens[:lead])}"
    found.append(_template(f"{leaf} {' '.join(tokens[lead:])}", USUAL))
    fields = min(rules.fields, n - lead) if n > 1 else 0
    cuts = [lead + (n - lead) * i // fields for i in range(fields + 1)] if fields else []
    for a, b in zip(cuts, cuts[1:], strict=False):
        opened = f"{leaf} {' '.join(tokens[lead:a])} {OPEN}{a} {' '.join(tokens[b:])}"
        found.append(_template(opened, SHORT if n < rules.short_tokens else USUAL))
    return found


def _template(words: str, kind: int) -> int:
    return text_hash(words) & ~3 | kind


def copy_keys(text: str) -> list[int]:
    """Keys of which near copies share one: each from the smallest hashes, in several orders, of 24 bytes from a word's start."""
    raw = text.encode("utf-8", "surrogatepass")
    starts, _ = word_spans(raw)
    if not len(starts):
        return []
    at = grams(raw + bytes(16))
    found = mix(mix(mix(at[starts]) + at[starts + 8]) + at[starts + 16])
    least = np.full(len(_ORDERS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(found), 4096):
        least = np.minimum(least, (found[None, i : i + 4096] ^ _ORDERS[:, None]).min(axis=1))
    keys = np.arange(KEYS, dtype=np.uint64)
    for part in least.reshape(KEYS, HASHES).T:
        keys = mix(keys + part)
    return keys.view(np.int64).tolist()


def _near_copies(keys: DataFrame) -> DataFrame:
    """(node, component) for documents with near copies, from their keys (``k1``, ``key``)."""
    first = keys.groupBy("key").agg(F.min("k1").alias("b"), F.max("k1").alias("last")).where("b != last")
    return components(keys.join(first, "key").select(F.col("k1").alias("a"), "b"), "near-copies")


def recurring_places(docs: DataFrame, rules: TemplateRules = TemplateRules()) -> DataFrame:
    """For each document with recurring lines: its row key (k1, k2) and the numbers of those lines, from 0."""

    def lines(docs: Iterator[tuple]) -> Iterator[tuple]:
        for text, k1, k2 in docs:
            seen: dict[int, list[int]] = {}
            for at, line in enumerate(text.split("\n")):
                if line.strip():
                    for template in templates(line, rules):
                        seen.setdefault(template, []).append(at)
            for template, places in seen.items():
                yield k1, k2, template, places, None
            if seen:
                yield k1, k2, None, None, copy_keys(text)

    keyed = documents(docs).select("text", *row_key())
    found = map_rows(keyed, lines, "k1 long, k2 long, template long, lines array<int>, keys array<long>")
    found = stored(found, "line-templates")
    copies = _near_copies(found.where("template IS NULL").select("k1", F.explode("keys").alias("key")))

    short = max(rules.min_documents, rules.min_short_share * found.where("template IS NULL").count())
    kind = F.col("template").bitwiseAND(3)
    needed = F.when(kind == LONG, rules.min_long_documents).when(kind == SHORT, short).otherwise(rules.min_documents)
    enough = F.col("count") >= needed
    often = found.where("template IS NOT NULL").groupBy("template").count().where(enough)
    shared = stored(found.select("k1", "k2", "template", "lines").join(often, "template", "left_semi"), "shared-templates")
    carriers = shared.join(copies, F.col("k1") == F.col("node"), "left").select("template", F.coalesce("component", "k1").alias("of"))
    recurring = carriers.distinct().groupBy("template").count().where(enough)
    return (
        shared.join(recurring, "template", "left_semi")
        .groupBy("k1", "k2")
        .agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("dropped"))
    )


def without_lines(text: str, dropped: list[int] | None) -> str:
    if not dropped:
        return text
    gone = set(dropped)
    return "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone)


def drop_recurring(docs: DataFrame, rules: TemplateRules = TemplateRules()) -> DataFrame:
    """One row per document: its lines, how many were dropped, and the text without them.

    NULL and empty texts have no lines to drop and stay empty.  Repeated rows
    are treated alike and count as one document.
    """
    keyed = documents(docs).select("doc_id", "text", *row_key())

    def cut(docs: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, dropped in docs:
            yield doc_id, text.count("\n") + 1 if text else 0, len(dropped or ()), without_lines(text, dropped)

    joined = keyed.join(recurring_places(docs, rules), ["k1", "k2"], "left").select("doc_id", "text", "dropped")
    return map_rows(joined, cut, "doc_id long, n_lines long, n_dropped long, clean_text string")
