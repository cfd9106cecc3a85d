"""Line-first cleaning: judge every line, drop the failing ones, reject documents that lose too much.

A line fails when it reads like

* punctuation noise: symbols or exclamation marks on a large share of its words,
* navigation: words strung together with separators such as ``|`` or ``»``,
* boilerplate: a short line with a stock phrase of web pages.

The kept text is what is left; a document is rejected when failing lines hold
more than ``max_lost`` of its word characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from dunlin.llm.frames import documents, map_rows

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
NOISE = SYMBOLS + "!"
# Marks that part the entries of a menu wherever they stand, and those that only do so between words.
SEPARATORS = ("|", "»", "›", "•", "·")
SPACED_SEPARATORS = (" > ", " / ")
# Phrases of web pages that ordinary sentences hardly hold, in the languages of the corpus.
NOTICES = re.compile(
    r"all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
    r"|enable javascript|uses? cookies|accept (?:all )?cookies|cookie (?:policy|settings)",
    re.IGNORECASE,
)
# Phrases that also occur in prose; they count where they are a good part of the line.
PROMPTS = re.compile(
    r"cookies?|privacy policy|terms of (?:use|service)|sign in|log in|subscribe|share this|read more|click here"
    r"|datenschutz|impressum|mentions légales|política de privacidad",
    re.IGNORECASE,
)
WINDOW = 8


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules; shares and marks are per word of the line."""

    max_noise_marks: float = 0.8
    max_separator_share: float = 0.25
    min_separators: int = 2
    max_boilerplate_words: int = 15
    min_prompt_share: float = 0.3
    max_lost: float = 0.3


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more, its first occurrence included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(n, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(again)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges)[:-1] > 0).sum())


def failing_rule(line: str, n_words: int, rules: LineRules) -> str | None:
    """The first rule that ``line`` fails, or None."""
    separators = sum(map(line.count, SEPARATORS)) - min(line.count("«"), line.count("»"))  # not quotation marks
    separators += sum(map(line.count, SPACED_SEPARATORS))
    if separators >= rules.min_separators and separators > rules.max_separator_share * n_words:
        return "navigation"
    if sum(map(line.count, NOISE)) > rules.max_noise_marks * n_words:
        return "punctuation"
    if n_words <= rules.max_boilerplate_words:
        prompts = sum(len(found.split()) for found in PROMPTS.findall(line))
        if prompts >= rules.min_prompt_share * n_words and prompts or NOTICES.search(line):
            return "boilerplate"
    return None


def clean_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """One row per document: word and repetition counts, the verdict and the text without failing lines.

    A NULL or empty text has zero counts, fails the base limits and keeps an
    empty text.  Repeated rows are judged alike, once each.
    """

    def rows(docs: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in docs:
            words = text.encode("utf-8", "surrogatepass").split()
            n_words = len(words)
            n_repeat = repeated_words(words)
            seen: set[str] = set()
            duplicates = lost = 0
            kept_lines = []
            for line in text.split("\n"):
                if line.strip(SPACES):
                    duplicates += line in seen
                    seen.add(line)
                    if failing_rule(line, len(line.split()), rules):
                        lost += len(line) - sum(map(line.count, SPACES))
                        continue
                kept_lines.append(line)
            word_chars = len(text) - sum(map(text.count, SPACES))
            base_failed = n_words < 20 or 100 * n_repeat > 30 * n_words
            kept = not base_failed and lost <= rules.max_lost * word_chars
            yield (doc_id, n_words, word_chars, sum(map(text.count, SYMBOLS)), duplicates, n_repeat,
                   base_failed, kept, lost, "\n".join(kept_lines))

    return map_rows(
        documents(df, id_col, text_col),
        rows,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, lost_chars long, clean_text string",
    )
