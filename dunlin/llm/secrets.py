"""Find secrets: known formats by pattern, unknown ones by how random they look.

A token that fits an encoding (such as hex, base32, base62 or base64) goes through
a battery under the hypothesis that it is random: chi-squared uniformity over the
alphabet, the number of runs of one character class, and serial correlation of
neighbours.  Ordinary words and identifiers pass such tests by luck when they are
short.  A model of their letter pairs and character classes therefore says how
much likelier the token is as a random one, which bounds the chance of such luck;
it is controlled over all tokens of a document as a false-discovery rate.

Where a token joins several parts by separators, the parts are also tested alone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dunlin.llm.frames import documents, map_rows

KEY_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}(?:={1,6}(?![A-Za-z0-9+/_=-]))?")
PARTS = [re.compile(rf"[A-Za-z0-9{joined}]{{20,}}") for joined in ("+/_-", "+/", "_-", "/", "_", "-", "")]
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
# Encodings from the smallest alphabet to the largest; the first that holds every character is taken.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "lower": "abcdefghijklmnopqrstuvwxyz",
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower base32": "abcdefghijklmnopqrstuvwxyz234567",
    "base36": "abcdefghijklmnopqrstuvwxyz0123456789",
    "upper base36": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base62": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}

# Half bits of surprise at each letter (a to z, in base 36) after each letter (a row each), in English words and identifiers.
LETTER_PAIRS = (
    "ha88geahahc687iai685bbedch 6dad7gff79h5de7bh99d7hih8e 6gce6eg7ah78df4eh9c6afhieh 7de93cgh5ghafe7fha9c8fggdh "
    "8e87cachfhf9a6ead567fcd8dh 7gcb87eh4ii8ee6fh7aa8heici aedf3gc97ii9c8bei87b9ehihf 4hgf4fhg7ifdce6hi9c9ahhieh "
    "bb8aabaighf8947aha77hbhcib 7iaf4iih9i8fhg69if9e4igiei 9gcb3ebf7ig8facdfb6cbh9ifh 7dda4dgh5if7gf6diga9afgi9g "
    "5agd4ghh7ifcae66ifabahhiei 7g876b6f9hccfb8dhf85abhifh cb87fbchdic985a8i5998cafhg 5ged5fgd9if7gf79g6b7befiai "
    "eeeefgihggibhdfcf9cf1iiiii 6fbb4dah7iddab6ei988bdfhbi ahaf5ed97hcbef99ge748ffhbi 7fbd4dh85ihcdf8ci79aageh9g "
    "a9bc8bci9ih685c8i776fhifih 4gfh2efg6ihhdebfifgghhfhhh 5fdc7eh85hibf87fi68eggceih 9d6d7bgd7ihachc6iec4fghbcf "
    "dbcc9cff9iia97c4hb65eeahde 8geh1fhc6iicae8hiddffigidf "
).split()
# Bits of surprise at a lower-case letter, upper-case letter, digit or separator after each of these.
CLASS_PAIRS = {
    "ll": 0.1, "lu": 6.0, "ld": 7.0, "ls": 3.9, "ul": 2.5, "uu": 0.5, "ud": 6.6, "us": 3.4,
    "dl": 3.4, "du": 5.0, "dd": 0.5, "ds": 2.6, "sl": 0.4, "su": 2.6, "sd": 5.1, "ss": 4.1,
}
# Bits of surprise at one character of a class when what comes before says nothing about it.
IN_CLASS = {"l": math.log2(26), "u": math.log2(26), "d": math.log2(10), "s": 2.0}


@dataclass(frozen=True)
class Battery:
    # Tokens whose combined test rejects randomness at this level are ordinary.
    reject_random: float = 0.01
    # Share of false finds accepted among the finds of a document.
    false_discovery: float = 0.001


def _tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _alphabet(token: str) -> str | None:
    return next((a for a in ENCODINGS.values() if set(token) <= set(a)), None)


def randomness(token: str) -> float:
    """Combined p-value of the three tests if ``token`` is random in its encoding; 0 if no encoding fits."""
    alphabet = _alphabet(token)
    if alphabet is None or len(token) < 3:
        return 0.0
    n, k = len(token), len(alphabet)
    codes = [alphabet.index(c) for c in token]
    spread = k / n * sum(codes.count(c) ** 2 for c in set(codes)) - n
    df = k - 1
    uniform = 0.5 * math.erfc((((spread / df) ** (1 / 3)) - (1 - 2 / (9 * df))) / math.sqrt(2 / (9 * df)) / math.sqrt(2))
    shares = [sum(map(test, alphabet)) / k for test in (str.isdigit, str.isupper, str.islower)]
    change = 1 - sum(s * s for s in shares)
    changes = class_changes(token)
    runs = _tail((changes - change * (n - 1)) / math.sqrt((n - 1) * change * (1 - change) + 1e-9))
    mean = (k - 1) / 2
    serial = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:], strict=False)) / ((k * k - 1) / 12)
    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, runs, _tail(serial / math.sqrt(n - 1))))
    return math.exp(-half) * (1 + half + half * half / 2)


def class_changes(token: str) -> int:
    """Changes between lower case, upper case and digits; other characters are passed over."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" for c in token if c.isalnum()]
    return sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))


def _ordinary_bits(token: str) -> float:
    """Surprise at the token, after its first character, if it is an ordinary word or identifier."""
    kinds = ["l" if c.islower() else "u" if c.isupper() else "d" if c.isdigit() else "s" for c in token]
    codes = [ord(c) - 97 for c in token.lower()]
    bits = 0.0
    for i in range(1, len(token)):
        pair = kinds[i - 1] + kinds[i]
        follows = pair in ("ll", "uu", "ul")
        bits += CLASS_PAIRS[pair] + (int(LETTER_PAIRS[codes[i - 1]][codes[i]], 36) / 2 if follows else IN_CLASS[kinds[i]])
    return bits


def by_luck(token: str) -> float:
    """Bound on the chance that an ordinary token looks as random as this one in its encoding; 1 if no encoding fits."""
    alphabet = _alphabet(token)
    if alphabet is None:
        return 1.0
    return 2.0 ** min(0.0, (len(token) - 1) * math.log2(len(alphabet)) - _ordinary_bits(token))


def random_tokens(text: str, battery: Battery = Battery()) -> list[tuple[int, int]]:
    """Spans of tokens that look random, with the false-discovery rate held over the whole text.

    Of a token and its parts, the widest that look random are given.
    """
    tested = []
    for m in TOKEN.finditer(text):
        whole = m[0].rstrip("=")
        for start, end in {part.span() for parts in PARTS for part in parts.finditer(whole)}:
            token = whole[start:end]
            if token.isdigit() or len(UUID.sub("", token)) < 20:
                continue
            luck = by_luck(token)
            likely = luck <= battery.false_discovery and randomness(token) >= battery.reject_random
            tested.append((luck if likely else 1.0, (m.start() + start, m.end() if end == len(whole) else m.start() + end)))
    tested.sort()
    passed = [i for i, (luck, _) in enumerate(tested, 1) if luck <= battery.false_discovery * i / len(tested)]
    widest: list[tuple[int, int]] = []
    for start, end in sorted((span for _, span in tested[: passed[-1]]), key=lambda s: (s[0], -s[1])) if passed else []:
        if not widest or end > widest[-1][1]:
            widest.append((start, end))
    return widest


def find(text: str, battery: Battery = Battery()) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and kind; ends are exclusive, positions are code points."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in KEY_WORDS):
        spans += [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    known = list(spans)
    spans += [(a, b, "random") for a, b in random_tokens(text, battery) if not any(x <= a and b <= y for x, y, _ in known)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str, spans: list[tuple[int, int, str]], mark: str = "<secret>") -> str:
    """``text`` with every span (overlapping ones as one) replaced by ``mark``."""
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan(docs: DataFrame, battery: Battery = Battery()) -> DataFrame:
    """Secrets of every whole text as an array of (start, end, kind), and the text without them.

    NULL and empty texts have none.  Repeated rows are scanned once each.
    """

    def rows(docs: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in docs:
            spans = find(text, battery)
            yield doc_id, [{"start": a, "end": b, "kind": k} for a, b, k in spans], redact(text, spans) if spans else text

    return map_rows(documents(docs), rows, "doc_id long, spans array<struct<start:int,end:int,kind:string>>, clean_text string")
