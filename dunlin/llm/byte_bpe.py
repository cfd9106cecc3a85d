"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import base64

import numpy as np

# The published split pattern of this vocabulary and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


class ByteBpe:
    """Encoder for a rank file (one base64 token and its rank per line)."""

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers; the special token's string is the special token."""
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
