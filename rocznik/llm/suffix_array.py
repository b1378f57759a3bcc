"""Suffix arrays by induced sorting, with array operations over whole buckets."""

from __future__ import annotations

import numpy as np

from rocznik.llm.text import mixed, prefix_hashes, range_hashes


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start of every suffix of a whole-number array, in order. The last symbol must be the smallest and stand only there.

    Suffixes are smaller (S) or larger (L) than the one after them. The leftmost S suffixes of each run are sorted
    first, by the substrings between them, and all others follow from their order in two passes over the buckets.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    change = np.append(np.sign(np.diff(symbols)), 1)  # the last suffix is S
    turn = np.where(change != 0, np.arange(size), size - 1)
    smaller = change[np.minimum.accumulate(turn[::-1])[::-1]] > 0
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1

    order = _induce(symbols, smaller, leftmost)
    is_left = np.zeros(size, bool)
    is_left[leftmost] = True
    sorted_left = order[is_left[order]]
    # Equal substrings, from one leftmost S suffix to the next, get the same name.
    after = np.zeros(size, np.int64)
    after[leftmost] = np.append(leftmost[1:], size - 1) + 1
    content = range_hashes(prefix_hashes(mixed(symbols.astype(np.uint64) + np.uint64(1))), sorted_left, after[sorted_left])
    names = np.zeros(size, np.int64)
    names[sorted_left] = np.cumsum(np.append(0, content[1:] != content[:-1]))
    return _induce(symbols, smaller, leftmost[np.argsort(_ranks(names[leftmost], 1))])


def _ranks(names: np.ndarray, span: int) -> np.ndarray:
    """Rank of every suffix of names, whose order over `span` names is known: pairs of names are named, recursively."""
    if span >= len(names) or names.max() == len(names) - 1:
        return names
    following = np.append(names[span:] + 1, np.zeros(span, np.int64))
    return _ranks(np.unique(names * (len(names) + 1) + following, return_inverse=True)[1], 2 * span)


def _induce(symbols: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given that of the leftmost S suffixes."""
    values, codes, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    ends = np.cumsum(counts)
    order = np.full(len(symbols), -1)
    seeds = leftmost[np.argsort(codes[leftmost], kind="stable")]
    seed_at = np.searchsorted(codes[seeds], np.arange(len(values) + 1))

    def place(found: np.ndarray, wanted: bool, free: np.ndarray, step: int) -> None:
        """Puts the suffixes before the found ones, if of the wanted type, into their buckets."""
        before = found[found > 0] - 1
        before = before[smaller[before] == wanted]
        if len(before):
            before = before[np.argsort(codes[before], kind="stable")]
            bucket = codes[before]
            begin = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            number = np.diff(np.append(begin, len(bucket)))
            order[free[bucket] + step * (np.arange(len(bucket)) - np.repeat(begin, number))] = before
            free[bucket[begin]] += step * number

    free = ends - counts  # L suffixes, from the front of each bucket
    for c in range(len(values)):
        at = ends[c] - counts[c]
        while at < free[c]:
            at, stop = free[c], order[at : free[c]]
            place(stop, False, free, 1)
        place(seeds[seed_at[c] : seed_at[c + 1]], False, free, 1)
    larger_end, free = free, ends - 1  # S suffixes, from the back
    for c in range(len(values) - 1, -1, -1):
        at = ends[c] - 1
        while at > free[c]:
            at, stop = free[c], order[free[c] + 1 : at + 1][::-1]
            place(stop, True, free, -1)
        place(order[ends[c] - counts[c] : larger_end[c]][::-1], True, free, -1)
    if order[0] < 0:
        order[0] = len(symbols) - 1
    return order


def common_prefixes(symbols: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each suffix, by its start, the length it shares with the suffix before it in the order, up to `limit`."""
    prefix, size = prefix_hashes(mixed(symbols.astype(np.uint64) + np.uint64(1))), len(symbols)
    a, b = order[:-1].copy(), order[1:].copy()
    shared, step = np.zeros(size - 1, np.int64), 1 << (max(1, limit).bit_length() - 1)
    while step:
        fits = np.flatnonzero((np.maximum(a, b) + step <= size) & (shared + step <= limit))
        same = fits[range_hashes(prefix, a[fits], a[fits] + step) == range_hashes(prefix, b[fits], b[fits] + step)]
        a[same], b[same], shared[same] = a[same] + step, b[same] + step, shared[same] + step
        step >>= 1
    out = np.zeros(size, np.int64)
    out[order[1:]] = shared
    return out
