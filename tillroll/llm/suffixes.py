"""Suffix ranks of a text by the difference-cover algorithm, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """The position of each suffix among all suffixes in lexicographic order.

    Suffixes at positions 1 and 2 modulo 3 are sampled.  Their first three
    symbols are sorted and named; if names repeat, the ranks of the sequence of
    names settle them.  The remaining suffixes are one symbol plus a sampled
    suffix, so one more sort orders them, and a merge places both kinds.
    """
    n = len(symbols)
    if n < 4:
        order = sorted(range(n), key=lambda i: symbols[i:].tolist())
        ranks = np.empty(n, np.int64)
        ranks[order] = np.arange(n)
        return ranks
    s = np.zeros(n + 4, np.int64)
    s[:n] = symbols + 1
    width = np.int64(s.max() + 1)
    if width > 1 << 20:
        s[:n] = np.unique(symbols, return_inverse=True)[1] + 1
        width = np.int64(s.max() + 1)

    one, two = np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)
    sampled = np.concatenate([one, two])
    triples = (s[sampled] * width + s[sampled + 1]) * width + s[sampled + 2]
    order = np.argsort(triples)
    new = np.ones(len(order), bool)
    new[1:] = triples[order][1:] != triples[order][:-1]
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(new) - 1
    # The names of the first kind end before those of the second begin: a triple
    # that reaches past the end of the text is unique to its kind.
    ranked = names if new.all() else suffix_ranks(names)

    rank = np.zeros(n + 4, np.int64)
    rank[sampled] = ranked + 1
    high = np.int64(len(sampled) + 2)
    rest = np.arange(0, n, 3)
    key = s[rest] * high + rank[rest + 1]
    order = np.argsort(key)
    rest, key = rest[order], key[order]
    out = np.zeros(n + 4, np.int64)
    # Against the first kind one symbol and a sampled rank decide, against the second two symbols.
    key_one = s[one] * high + rank[one + 1]
    wide = lambda at: (s[at] * width + s[at + 1]) * high + rank[at + 2]
    key_two, key_rest = wide(two), wide(rest)
    out[one] = rank[one] + np.searchsorted(key, key_one)
    out[two] = rank[two] + np.searchsorted(key_rest, key_two)
    out[rest] = (
        np.arange(len(rest)) + 1 + np.searchsorted(np.sort(key_one), key) + np.searchsorted(np.sort(key_two), key_rest)
    )
    taken = out[:n]
    return taken - 1 if n % 3 == 0 else taken - 1 - (taken > out[n])


def repeated_starts(data: np.ndarray, at: np.ndarray, length: int, same: np.ndarray) -> np.ndarray:
    """Which of the positions ``at`` start ``length`` bytes that also start at another of them.

    In suffix order equal prefixes stand side by side, so each position is
    compared with its neighbours only.  ``same`` has the fingerprint of the
    ``length`` bytes at each of the positions.
    """
    order = np.argsort(suffix_ranks(data.astype(np.int64))[at])
    equal = same[order][1:] == same[order][:-1]
    found = np.zeros(len(at), bool)
    found[order[1:][equal]] = True
    found[order[:-1][equal]] = True
    return found
