"""Token ids of a BPE vocabulary that marks word ends, equal to those of the ``tokenizers`` library.

A text is cut at ASCII white space, which no token crosses, and each distinct
piece is encoded once.  A word's end is written as a space, so that the byte
merges of ``tiktoken`` apply to a vocabulary with end marks.
"""

from __future__ import annotations

import json
import re

import numpy as np

END_OF_WORD = "</w>"
# Pieces kept between documents: how many, and up to which length in bytes.
KNOWN_PIECES = 600_000
LONGEST_KNOWN = 40
# How the vocabulary cuts lower-case text into words, for letters and digits up to LAST_SIMPLE.
LAST_SIMPLE = "\u0557"
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\w ]|_)+").findall


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: printable ones for themselves, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class WordBpe:
    """Encoder for a ``tokenizers`` file of this kind."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            stated = json.load(f)
        self.special = {t["content"]: t["id"] for t in stated["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        symbols, ranks = byte_symbols(), {}
        for token, i in stated["model"]["vocab"].items():
            if token not in self.special:
                word = token.removesuffix(END_OF_WORD)
                ranks[bytes(symbols[c] for c in word) + b" " * (word != token)] = i
        self.id_type = np.dtype("<u2" if max([*ranks.values(), *self.special.values()]) < 1 << 16 else "<u4")
        self.space = ranks[b" "]
        self.merges = tiktoken.Encoding("word_bpe", pat_str="[^ ]* ", mergeable_ranks=ranks, special_tokens={})
        self.library = Tokenizer.from_file(path)
        self.normalize = self.library.normalizer.normalize_str
        self.known: dict[bytes, bytes] = {}

    def _pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece; in the joined text a space of its own ends a piece."""
        texts = [p.decode("utf-8") for p in pieces]
        # Newer letters and all other scripts go through the library, whose character classes decide.
        rare = [i for i, text in enumerate(texts) if not text.isascii() and max(text) > LAST_SIMPLE]
        for i in rare:
            texts[i] = ""
        joined = []
        for text in texts:
            text = text.lower() if text.isascii() else self.normalize(text)
            if text.isalpha():
                joined.append(text)
            else:
                joined += WORDS(text)
            joined.append("")
        ids = self.merges.encode_to_numpy(" ".join(joined) + " ")
        ends = np.flatnonzero(ids == self.space).tolist()
        raw, size = ids.astype(self.id_type).tobytes(), self.id_type.itemsize
        found = [raw[a * size : b * size] for a, b in zip([0, *(e + 1 for e in ends)], ends, strict=False)]
        for i in rare:
            ids = self.library.encode(pieces[i].decode("utf-8"), add_special_tokens=False).ids
            found[i] = np.array(ids, self.id_type).tobytes()
        return found

    def _plain(self, text: str) -> bytes:
        pieces = text.encode("utf-8").split()
        ids = list(map(self.known.get, pieces))
        if None in ids:
            new = list({p for p, known in zip(pieces, ids, strict=True) if known is None})
            found = dict(zip(new, self._pieces(new), strict=True))
            ids = [found[p] if known is None else known for p, known in zip(pieces, ids, strict=True)]
            if len(self.known) + len(found) > KNOWN_PIECES:
                self.known.clear()
            self.known.update((p, i) for p, i in found.items() if len(p) <= LONGEST_KNOWN)
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian integers of ``id_type``; the string of a special token is that token."""
        if self.specials is None or not self.specials.search(text):
            return self._plain(text)
        return b"".join(
            np.array([self.special[part]], self.id_type).tobytes() if part in self.special else self._plain(part)
            for part in self.specials.split(text)
        )
