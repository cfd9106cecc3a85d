"""Exact merge-based SentencePiece encoding by backtracking, and decoding.

A merge-based encoder splits text into the one sequence of pieces in which every
two neighbours would come out unchanged if their joined text were merged again.
So the encoder walks the text with the longest matching piece (Aho-Corasick),
keeps it if it is compatible with the piece before, tries shorter ones if not,
and steps back when none is left; a bitfield of failed positions keeps any
position from being tried twice.

Pieces hold a space mark only at their start, so words are encoded one at a time
and looked up when they come again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

from pyspark.sql import DataFrame

from dunlin.llm.frames import documents, map_rows

SPACE = "\u2581"
MARKED_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class Bounded(dict):
    """A cache that computes missing entries and holds at most ``limit`` of them.

    When half of them are new, the older half goes, without those that were used again meanwhile.
    Keys longer than ``longest`` are computed each time: text without spaces is one long word, and rarely the same twice.
    """

    def __init__(self, compute, limit: int, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) > self.longest:
            return value
        if len(self) >= self.limit // 2:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class PieceBpe:
    """Encoder and decoder for the vocabulary of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_path: str, cached_words: int = 600_000):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.begin, self.end = (array("I", [i]).tobytes() for i in (model.bos_id(), model.eos_id()))
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.byte_ids.items()}
        silent = {i for i in ids if model.is_control(i)}
        normal = [i for i in ids if i not in self.byte_of and i not in silent and i != model.unk_id()]
        self.id_of = {self.pieces[i]: i for i in normal}
        self.score = {self.pieces[i]: model.get_score(i) for i in normal}
        self.surface_of = [
            bytes([self.byte_of[i]]) if i in self.byte_of else b"" if i in silent else self.pieces[i].encode() for i in ids
        ]
        self.matcher = ahocorasick.Automaton()
        for piece in self.id_of:
            if len(self.merge(piece)) == 1:  # others never come out of merging
                self.matcher.add_word(piece, piece)
        self.shorter = {piece: self._prefix(piece) for piece in self.matcher}
        self.matcher.make_automaton()
        self.compatible = Bounded(lambda pair: self.merge(pair[0] + pair[1]) == list(pair), 400_000)
        self.words = Bounded(self._word, cached_words)

    def _prefix(self, piece: str) -> str | None:
        """The longest shorter piece that ``piece`` starts with."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.matcher), None)

    def merge(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, leftmost first, until none can be; meant for the text of two pieces."""
        parts, score = list(text), self.score
        while len(parts) > 1:
            joined = [score.get(a + b, -1e30) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(joined)
            if best == -1e30:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def split(self, text: str) -> list[str]:
        """Pieces of ``text``; a character outside the vocabulary is a piece of its own."""
        compatible, shorter, size = self.compatible, self.shorter.get, len(text)
        longest = [piece for _, piece in self.matcher.iter_long(text)]
        whole = "".join(longest) == text
        if not whole:  # a character outside the vocabulary
            longest = [self.longest(text, 0)] if text else []
        fits = list(map(compatible.__getitem__, pairwise(longest)))
        if whole and False not in fits:
            return longest
        kept = fits.index(False) + 1 if False in fits else len(longest)
        out = longest[:kept]
        pos = sum(map(len, out))
        piece = longest[kept] if kept < len(longest) else self.longest(text, pos) if pos < size else ""
        failed = bytearray(size + 1)
        while pos < size:
            end = pos + len(piece)
            if not failed[end] and (not out or compatible[out[-1], piece]):
                out.append(piece)
                pos = end
                piece = self.longest(text, pos) if pos < size else ""
                continue
            piece = shorter(piece)
            while piece is None:
                failed[pos] = 1
                last = out.pop()
                pos -= len(last)
                piece = shorter(last)
        return out

    def longest(self, text: str, pos: int) -> str:
        """The longest piece that starts at ``pos``."""
        last, piece = next(self.matcher.iter_long(text, pos), (pos, ""))
        return piece if piece and last - len(piece) + 1 == pos else text[pos]

    def ids(self, text: str) -> list[int]:
        """Ids of marked text (spaces already replaced), characters outside the vocabulary as their bytes."""
        pieces = self.split(text)
        found = list(map(self.id_of.get, pieces))
        if None in found:
            found = [i for p in pieces for i in ([self.id_of[p]] if p in self.id_of else [self.byte_ids[b] for b in p.encode()])]
        return found

    def _word(self, word: str) -> tuple[bytes, str]:
        ids = self.ids(word)
        surface = word if self.byte_of.keys().isdisjoint(ids) else self.surface(ids)
        return array("I", ids).tobytes(), word if surface == word else surface  # share the key's memory

    def surface(self, ids: list[int]) -> str:
        """Text of ``ids`` with spaces still marked."""
        return b"".join(map(self.surface_of.__getitem__, ids)).decode("utf-8", "replace")

    def encode_and_decode(self, text: str) -> tuple[bytes, str]:
        """All ids (begin and end included) as little-endian unsigned 32-bit integers, and the text they decode to."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        if SPACE * 2 in marked or marked.endswith(SPACE):
            words = MARKED_WORD.findall(marked)
        else:
            words = [SPACE + w for w in marked.split(SPACE)[1:]]
        ids, surfaces = zip(*map(self.words.__getitem__, words), strict=True) if words else ((), ())
        return self.begin + b"".join(ids) + self.end, self.text("".join(surfaces))

    def text(self, surface: str) -> str:
        """Readable text of decoded pieces: the mark before the first word goes, the others are spaces."""
        return surface.removeprefix(SPACE).replace(SPACE, " ")

    def decode(self, ids: list[int]) -> str:
        return self.text(self.surface(ids))


@cache
def encoder(model_path: str) -> PieceBpe:
    """The encoder of a model, kept with all words it has met for the later tasks of the same Python process."""
    return PieceBpe(model_path)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Token ids (4 bytes each, little-endian) and decoded text of every whole text; NULL is encoded as empty text."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def rows(docs: Iterator[tuple]) -> Iterator[tuple]:
        bpe = encoder(path)
        for doc_id, text in docs:
            yield doc_id, *bpe.encode_and_decode(text)

    return map_rows(documents(docs), rows, "doc_id long, ids binary, decoded string")

