"""What a tokenizer said about chunks of text seen before.

Tokenizers never merge across certain boundaries, so a text's tokens are those of
its chunks in a row. Natural text repeats its words, which makes a dictionary
lookup stand for most of the encoding.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from typing import Any

#: Memory for chunks and their values in one Python worker.
MEMORY_BYTES = 128 << 20
#: What a short chunk takes besides its text: two objects and their places in a dictionary.
ENTRY_BYTES = 200
BATCH_CHARS = 1 << 20

#: The memory that this Python worker keeps. Workers go on to other stages.
_kept: list[ChunkMemory] = []


class Known(dict):
    """Chunks remembered for good, and behind them those of the current batch."""

    current: dict[Hashable, Any] = {}

    def __missing__(self, chunk: Hashable) -> Any:
        return self.current[chunk]


class ChunkMemory:
    """Encodes the unseen chunks of a batch together, in batches balanced by size.

    The memory fills with the chunks met first, which are the frequent ones; later
    ones are remembered for the current batch only. A worker keeps one memory: another
    one that begins to fill takes its place.
    """

    def __init__(self, encode: Callable[[list], list[Any]], known: dict[Hashable, Any] | None = None,
                 limit: int = MEMORY_BYTES, entry_bytes: int = ENTRY_BYTES):
        self.encode, self.first, self.limit, self.entry_bytes = encode, known or {}, limit, entry_bytes
        self.forget()

    def forget(self) -> None:
        self.known, self.size = Known(self.first), 0

    def look_up(self, texts: Sequence[Sequence[Hashable]]) -> Callable[[Hashable], Any]:
        """A function that gives the value of every chunk in ``texts``."""
        if self.limit and self not in _kept:
            while _kept:
                _kept.pop().forget()
            _kept.append(self)
        fresh = list(set().union(*texts).difference(self.known))
        values: dict[Hashable, Any] = {}
        start = size = total = 0
        for end, chunk in enumerate(fresh, 1):
            size += len(chunk)
            if size >= BATCH_CHARS or end == len(fresh):
                values.update(zip(fresh[start:end], self.encode(fresh[start:end]), strict=True))
                start, size, total = end, 0, total + size
        total += len(fresh) * self.entry_bytes
        if self.size + total <= self.limit:
            self.known.update(values)
            self.known.current = {}
            self.size += total
        else:
            self.known.current = values
        return self.known.__getitem__
