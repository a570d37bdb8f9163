"""Tokenizing at dictionary speed: texts are cut at spaces and each distinct piece is encoded once per worker.

Byte-level and word-level BPE never merge across the point where a space follows another
character, so the tokens of a text are those of its pieces, in order.
"""

from __future__ import annotations

import re
from collections.abc import Callable

#: Pieces that a worker remembers. A full cache starts afresh, so memory is bounded and results are unchanged.
CACHED_PIECES = 1 << 19

_AFTER_WORD = re.compile(r"(?<=\S)(?= )")


class PieceCache(dict):
    """Maps a piece to what ``encode(prefix + piece)`` gives, computed on first use."""

    def __init__(self, encode: Callable, prefix: str = "", limit: int = CACHED_PIECES):
        super().__init__()
        self.encode, self.prefix, self.limit = encode, prefix, limit

    def __missing__(self, piece: str):
        value = self.encode(self.prefix + piece)
        if len(self) >= self.limit:
            self.clear()
        self[piece] = value
        return value


class TextEncoder:
    """Encodes whole texts to the joined bytes of their pieces' ids."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.after_space = PieceCache(encode, " ")
        self.other = PieceCache(encode)

    def __call__(self, text: str) -> bytes:
        if "  " in text or text.endswith(" "):
            # A run of spaces belongs to the piece that follows it.
            return b"".join(map(self.other.__getitem__, _AFTER_WORD.split(text)))
        first, *rest = text.split(" ")
        return self.other[first] + b"".join(map(self.after_space.__getitem__, rest))
