"""Cutting texts at white space, into plain words or into pieces for tokenizers.

The tokenizers here never join characters across the start of a run of white
space. So a text can be cut there, and what a piece encodes to can be reused.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable
from itertools import chain

#: Unicode's White_Space characters.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A run of white space with what follows it, up to the next run.
PIECE = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: Distinct pieces that one Python worker remembers before it starts anew.
MEMORY_PIECES = 600_000

EDGE = b" \t\n\r\x0b\x0c" + string.punctuation.encode()


def word_keys(text: bytes) -> list[bytes]:
    """The words of a text in lower case, without punctuation around them."""
    return [w.strip(EDGE) for w in text.lower().split()]


class Remembered:
    """Encoded pieces of a worker, filled for many new pieces at a time."""

    def __init__(self, encode: Callable[[list], Iterable[bytes]], limit: int = MEMORY_PIECES):
        self.encode, self.limit, self.known = encode, limit, {}

    def join(self, texts: list[list]) -> list[bytes]:
        """For each text, given as its pieces, the joined encodings."""
        if len(self.known) > self.limit:
            self.known = {}
        known = self.known
        new = list(set(chain.from_iterable(texts)).difference(known))
        if new:
            known.update(zip(new, self.encode(new)))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in texts]
