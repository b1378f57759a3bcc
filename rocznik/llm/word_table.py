"""Token ids of whole texts, put together from those of their distinct words with array operations."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text at once: enough for most words to come again.
TEXT_BYTES = 1 << 22
_CACHED_WORDS = 500_000
#: New words that a finder gets at once, so that its arrays stay small however many there are.
_NEW_WORDS = 1 << 14


def cut_texts(data: np.ndarray, at: np.ndarray, starts: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The texts cut before every byte in `starts`, and where each text starts among the cuts.

    `starts` may only name first bytes of characters. Every byte lies in one cut, and none reaches into the next text.
    """
    starts = starts.copy()
    starts[at[at < len(data)]] = True
    start = np.flatnonzero(starts)
    ends = np.append(start, len(data)).astype(np.int32)
    cuts = pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
    return cuts.dictionary_encode(), np.searchsorted(start, at)


def runs(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each run, one run after another."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(length.sum())


class Found(NamedTuple):
    """What stands for each of several words: its ids, joined in `ids`, their number, and a row of measures."""

    ids: np.ndarray
    length: np.ndarray
    measures: np.ndarray


class WordTable:
    """What was found once for each distinct word, kept for later texts.

    Each of `finders` takes a list of words. The table starts anew when it would hold more than `most` words, so its size
    is bounded.
    """

    def __init__(self, *finders: Callable[[list[str]], Found], most: int = _CACHED_WORDS):
        self.finders, self.most = finders, most
        self._clear()

    def _clear(self) -> None:
        self.known = pa.array([], pa.string())
        self.found = [joined([]) for _ in self.finders]
        self.start = [np.zeros(0, np.int64) for _ in self.finders]

    def rows(self, words: pa.DictionaryArray) -> np.ndarray:
        """The table's row of each word, for all finders."""
        rows = pc.fill_null(pc.index_in(words.dictionary, self.known), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(rows < 0)
        if len(self.known) + len(new) > self.most:
            self._clear()
            new = np.arange(len(rows))
        if len(new):
            rows[new] = np.arange(len(self.known), len(self.known) + len(new))
            some = words.dictionary.take(pa.array(new))
            self.known = pa.concat_arrays([self.known, some])
            parts = [[found] if len(found.length) else [] for found in self.found]
            for i in range(0, len(some), _NEW_WORDS):
                part = some.slice(i, _NEW_WORDS).to_numpy(zero_copy_only=False).tolist()
                for found, find in zip(parts, self.finders):
                    found.append(find(part))
            self.found = [Found(*map(np.concatenate, zip(*found))) for found in parts]
            self.start = [np.cumsum(found.length) - found.length for found in self.found]
        return rows[words.indices.to_numpy()]

    def gather(self, rows: np.ndarray, finder: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words in these rows, joined, and where each word starts among them, with the end."""
        length = self.found[finder].length[rows]
        return self.found[finder].ids[runs(self.start[finder][rows], length)], np.concatenate([[0], np.cumsum(length)])


def joined(ids: list[list[int]], skip: int = 0) -> Found:
    """Lists of ids without the first `skip` of each, and no measures."""
    length = np.fromiter(map(len, ids), np.int64, len(ids)) - skip
    flat = np.fromiter(chain.from_iterable(ids), np.int32, length.sum() + skip * len(ids))
    return Found(flat[runs(np.cumsum(length + skip) - length, length)] if skip else flat, length, np.zeros((len(ids), 0)))


def merged(some: Found, others: Found, is_some: np.ndarray) -> Found:
    """What was found for two parts of a list of words, in the order of the list; `is_some` tells which part has each word."""
    place = np.empty(len(is_some), np.int64)
    place[np.concatenate([np.flatnonzero(is_some), np.flatnonzero(~is_some)])] = np.arange(len(is_some))
    ids, length, measures = map(np.concatenate, zip(some, others))
    return Found(ids[runs((np.cumsum(length) - length)[place], length[place])], length[place], measures[place])
