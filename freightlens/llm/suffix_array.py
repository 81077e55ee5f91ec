"""Suffix sorting by difference covers, on numpy arrays."""

from __future__ import annotations

import numpy as np


# Up to this many names, triples are numbered by a table instead of by sorting.
DIRECT_NAMES = 300


def triple_names(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """Numbers from 1 that order triples of names as the triples themselves."""
    base = int(max(first.max(initial=0), second.max(initial=0), third.max(initial=0))) + 1
    if base <= DIRECT_NAMES:
        key = (first * base + second) * base + third
        used = np.zeros(base ** 3, dtype=bool)
        used[key] = True
        return np.cumsum(used)[key]
    if base ** 3 < 1 << 63:
        key = (first * base + second) * base + third
    else:
        key = np.unique(first * base + second, return_inverse=True)[1] * base + third
    return np.unique(key, return_inverse=True)[1] + 1


class Sorted:
    """Keys with their order, to count how many of them are below others."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def lower_than(self, other: Sorted) -> np.ndarray:
        """How many of these keys are below each key of ``other``."""
        counts = np.empty(len(other.keys), dtype=np.int64)
        counts[other.order] = np.searchsorted(self.keys, other.keys)
        return counts


def suffix_ranks(names: np.ndarray, depth: int) -> np.ndarray:
    """Rank of every suffix of ``names`` (all above 0) by its first ``depth`` names.

    Suffixes that start at two of three positions are sampled: their triples are
    sorted and named, and the string of these names is ranked in turn. Every
    other suffix is one name followed by a sampled one, so it merges into the
    sample by comparing few names. Ranking stops when names cover ``depth``;
    suffixes that agree that far get neighbouring or equal ranks.
    """
    n = len(names)
    if depth <= 1 or n < 3:
        return names.astype(np.int64) if depth <= 1 else np.array(
            [sum(names[j:].tolist() < names[i:].tolist() for j in range(n)) for i in range(n)], dtype=np.int64)
    text = np.concatenate([names.astype(np.int64), np.zeros(5, dtype=np.int64)])
    ones, twos, rest = np.arange(1, n, 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sample = np.concatenate([ones, twos])
    named = triple_names(text[sample], text[sample + 1], text[sample + 2])
    if named.max() < len(sample):
        # A lowest name between the halves ends the suffixes of the first.
        joined = np.concatenate([named[:len(ones)] + 1, [1], named[len(ones):] + 1])
        named = np.delete(suffix_ranks(joined, -(-depth // 3)), len(ones)) + 1
    rank = np.zeros(len(text), dtype=np.int64)
    rank[sample] = named

    # Against suffixes at the first sampled position compare a name and a rank,
    # against those at the second two names and a rank.
    base = int(max(text.max(), rank.max())) + 1
    pair = text * base + np.append(rank[1:], 0)
    second = np.unique(np.concatenate([pair[twos + 1], pair[rest + 1]]), return_inverse=True)[1]
    base = len(second) + 1
    from_two, from_rest = text[twos] * base + second[:len(twos)], text[rest] * base + second[len(twos):]
    lower = np.cumsum(np.bincount(named))
    place = np.empty(n, dtype=np.int64)
    place[sample] = lower[named - 1]
    by_pair, of_ones = Sorted(pair[rest]), Sorted(pair[ones])
    place[ones] += by_pair.lower_than(of_ones)
    place[rest] = by_pair.lower_than(by_pair) + of_ones.lower_than(by_pair)
    by_three, of_twos = Sorted(from_rest), Sorted(from_two)
    place[twos] += by_three.lower_than(of_twos)
    place[rest] += of_twos.lower_than(by_three)
    return place
