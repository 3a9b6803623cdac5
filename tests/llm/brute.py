"""Plain versions of what the text and vector operators compute, for small tables."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations


def components(nodes: list, links: list[tuple]) -> dict:
    """The smallest node that each node reaches over links."""
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def close_pairs(values: dict, close) -> list[tuple]:
    return [(a, b) for a, b in combinations(values, 2) if close(values[a], values[b])]


def without_repeats(texts: dict[int, str | None], window: int) -> dict[int, tuple[int, int, str]]:
    """Number of words, of removed words, and the kept text of each document."""
    words = {k: (t or "").encode().split() for k, t in texts.items()}
    first = defaultdict(lambda: max(texts) + 1)
    for key, some in words.items():
        for i in range(len(some) - window + 1):
            run = tuple(some[i : i + window])
            first[run] = min(first[run], key)
    out = {}
    for key, some in words.items():
        gone = set()
        for i in range(len(some) - window + 1):
            if first[tuple(some[i : i + window])] < key:
                gone.update(range(i, i + window))
        kept = [w for i, w in enumerate(some) if i not in gone]
        out[key] = (len(some), len(gone), b" ".join(kept).decode())
    return out
