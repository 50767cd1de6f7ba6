"""Merging sorted, front-coded runs of strings without comparing known prefixes again.

A run stores each string as the length it shares with the one before and the rest.
The loser tree keeps, for every waiting string, how much it shares with the last one
that came out. Of two strings the one sharing more comes first; only when they share
the same are bytes compared, and only from there on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def shared_length(a: bytes, b: bytes, known: int = 0) -> int:
    """The length of the common prefix, of which the first ``known`` bytes are certain."""
    most = min(len(a), len(b))
    if a[known:most] == b[known:most]:
        return most
    step = 16
    while a[known:known + step] == b[known:known + step]:
        known += step
        step *= 2
    while step > 1:
        step //= 2
        if a[known:known + step] == b[known:known + step]:
            known += step
    return known


def front_coded(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """The lengths that sorted strings share with the ones before, and their rests."""
    shared = [0, *(shared_length(a, b) for a, b in zip(strings, strings[1:], strict=False))][:len(strings)]
    return shared, [s[n:] for s, n in zip(strings, shared, strict=True)]


def merged(runs: Sequence[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """(run, length shared with the string before, string) of all runs in order."""
    size = 1 << max(0, (len(runs) - 1).bit_length())
    current: list[bytes | None] = [None] * size  # None: the run has ended
    shared = [0] * size
    losers = [0] * size

    def advance(run: int) -> None:
        coded = next(runs[run], None)
        if coded is None:
            current[run], shared[run] = None, -1
        else:
            shared[run] = coded[0]
            current[run] = (current[run] or b"")[:coded[0]] + coded[1]

    def first(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        one, two = current[a], current[b]
        if one is None or two is None:
            return a, b
        known = shared_length(one, two, shared[a])
        if one[known:known + 1] > two[known:known + 1]:
            a, b = b, a
        shared[b] = known
        return a, b

    for run in range(size):
        if run < len(runs):
            advance(run)
        else:
            shared[run] = -1
    winners = list(range(size))
    level = size
    while level > 1:  # the first round, from the leaves to the top
        level //= 2
        played = [first(winners[2 * k], winners[2 * k + 1]) for k in range(level)]
        winners = [w for w, _ in played]
        losers[level:2 * level] = [loser for _, loser in played]
    best = winners[0]
    while current[best] is not None:
        yield best, shared[best], current[best]
        advance(best)
        node = (best + size) // 2
        while node:
            best, losers[node] = first(best, losers[node])
            node //= 2
