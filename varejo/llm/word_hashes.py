"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A text's bytes are never turned into Python strings: words are runs of bytes that a
table marks as word bytes, and a running polynomial sum gives the hash of any run.
"""

from __future__ import annotations

import numpy as np

FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: A-Z to a-z, all other bytes as they are.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

KEPT_POWERS = 1 << 20
_powers: dict[str, np.ndarray] = {}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences over all bits."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the factor and of its inverse. Long runs of them are made
    anew each time, since workers outlive their tasks."""
    if n > KEPT_POWERS:
        return power_run(FACTOR, n), power_run(INVERSE, n)
    if not _powers:
        _powers.update(up=power_run(FACTOR, KEPT_POWERS), down=power_run(INVERSE, KEPT_POWERS))
    return _powers["up"][:n], _powers["down"][:n]


def power_run(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, out=steps)


def running_sums(raw: np.ndarray) -> np.ndarray:
    """Sums from which ``run_hashes`` takes the hash of any run of bytes."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(len(raw))[0], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def words(raw: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, lower-cased, and the bounds of each text's words among them."""
    hashes, of_text, _, _ = placed_words(raw, bounds, is_word)
    return hashes, of_text


def placed_words(raw: np.ndarray, bounds: np.ndarray,
                 is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The same with the bytes at which each word starts and ends.

    ``raw`` holds the texts' bytes one after another and ``bounds`` where they begin
    and end; ``is_word`` says for every byte value whether it belongs to words.
    """
    lower = LOWER[raw]
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = is_word[lower]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(raw))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return run_hashes(running_sums(lower), starts, ends), np.searchsorted(starts, bounds), starts, ends


def joined(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n neighbouring words."""
    total = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        total = (total + hashes[k:k + len(total)]) * FACTOR
    return mixed(total)
