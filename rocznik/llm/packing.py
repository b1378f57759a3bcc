"""Packs tokenised documents into training windows of several context sizes.

Every document is routed to the shortest context size that holds it; what is longer than the largest is cut into full
windows first. Windows are built from the longest tier down. The gap beside a long document is filled with the largest
shorter documents that fit, and the last few tokens with the head of one more, whose rest stays in the pool. All
windows are full, so there is no padding, and few documents are cut. The windows of the whole table are then dealt into
step groups that hold nearly the same number of tokens and the same mix of sizes.

Each task packs its own rows in pools, so no text is shuffled and memory does not grow with a partition.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rocznik.llm.storage import written
from rocznik.llm.text import ASCII_LOWER, text_chunks
from rocznik.llm.word_table import TEXT_BYTES, Found, WordTable, cut_texts, joined, merged, runs

TIERS = (256, 512, 1024, 2048)
POOL_TOKENS = 4_000_000
STEP_TOKENS = 1 << 19
_WORDS_AT_ONCE = 1000
#: How the names of special tokens start.
_SPECIAL = b"<|"
#: Kinds of bytes; accented letters of Latin alphabets are known by their last byte.
_OTHER, _BLANK, _LETTER, _ACCENTED, _DIGIT, _MARK, _APOSTROPHE = range(7)
_KINDS = np.array([_BLANK if c in " \n" else _APOSTROPHE if c == "'" else _LETTER if "a" <= c <= "z" else _DIGIT if "0" <= c <= "9"
                   else _MARK if "!" <= c <= "~" and not c.isalpha() else _OTHER for c in map(chr, range(256))], np.uint8)
#: Between which kinds a text may be cut. Digits stand alone; an apostrophe may belong to the letters behind it.
_CUT = np.zeros((7, 7), bool)
_CUT[[_BLANK, _DIGIT]] = _CUT[:, [_BLANK, _DIGIT]] = True
_CUT[_BLANK, _BLANK] = False
_CUT[[_LETTER, _ACCENTED], _MARK] = _CUT[[_LETTER, _ACCENTED], _APOSTROPHE] = _CUT[_MARK, _LETTER] = True



class Piece(NamedTuple):
    """Tokens start:start + length of a document, at offset of a window."""

    doc: int
    start: int
    length: int
    window: int
    offset: int


class WordTokenizer:
    """Token ids of whole texts, put together from those of their words.

    For tokenizers that lower-case, drop white space, take digits one by one and never join letters with punctuation, a
    text's ids are those of its words and marks in order, and each of these needs to be encoded once only.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.table = WordTable(self._find)
        # Ids of pieces that end a word.
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True

    def _find(self, words: list[str]) -> Found:
        """Words of letters are encoded as one text, which is faster; the pieces that end a word tell them apart."""
        plain = np.fromiter(map(str.isalpha, words), bool, len(words))
        letters = [w for w, p in zip(words, plain) if p]
        blocks = [" ".join(letters[i : i + _WORDS_AT_ONCE]) for i in range(0, len(letters), _WORDS_AT_ONCE)]
        ids = joined([x.ids for x in self.tokenizer.encode_batch_fast(blocks, add_special_tokens=False)]).ids
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(letters):  # a letter that is written as several characters may end a word within
            return self._each(words)
        return merged(Found(ids, np.diff(ends, prepend=0), np.zeros((len(ends), 0))), self._each([w for w, p in zip(words, plain) if not p]), plain)

    def _each(self, words: list[str]) -> Found:
        return joined([x.ids for i in range(0, len(words), 20_000) for x in self.tokenizer.encode_batch_fast(words[i : i + 20_000], add_special_tokens=False)])

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and where each text starts among them, with the end."""
        if _SPECIAL in data.tobytes():  # the names of special tokens count as such only in one piece and as they are
            kind = np.where(_KINDS[data] == _BLANK, _BLANK, _OTHER)
        else:
            data = ASCII_LOWER[data]
            kind = _KINDS[data]
            kind[1:][(data[:-1] >= 0xC3) & (data[:-1] <= 0xC5) & (data[1:] & 0x3F != 0x17) & (data[1:] & 0x3F != 0x37)] = _ACCENTED
        starts = np.ones(len(data), bool)
        starts[1:] = _CUT[kind[:-1], kind[1:]]
        words, first = cut_texts(data, at, starts)
        ids, places = self.table.gather(self.table.rows(words))
        return ids, places[first]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> tuple[list[Piece], list[int]]:
    """Pieces that cover every token of every document once, and the size of each window.

    All windows have a size of `tiers`, but for the last tokens of the pool, which get windows of smaller powers of two.
    """
    largest, pieces, sizes = tiers[-1], [], []
    waiting: list[tuple[int, int, int]] = []  # (length, document, start), by length

    def take(size: int, part: tuple[int, int, int], offset: int) -> None:
        """Puts the head of a part into the open window; the rest waits."""
        length, doc, start = part
        used = min(length, size - offset)
        pieces.append(Piece(doc, start, used, len(sizes), offset))
        if used < length:
            insort(waiting, (length - used, doc, start + used))

    for doc, length in enumerate(lengths):
        full = length - length % largest
        for start in range(0, full, largest):
            pieces.append(Piece(doc, start, largest, len(sizes), 0))
            sizes.append(largest)
        if full < length:
            waiting.append((length - full, doc, full))
    waiting.sort()
    left = sum(part[0] for part in waiting)
    while waiting:
        size = next(t for t in tiers if t >= waiting[-1][0])
        while size > left:  # the pool's last tokens
            size //= 2
        offset = 0
        while offset < size:
            fit = bisect_right(waiting, (size - offset, len(lengths), 0)) - 1
            part = waiting.pop(fit if fit >= 0 else 0)
            take(size, part, offset)
            offset += pieces[-1].length
        sizes.append(size)
        left -= size
    return pieces, sizes


def with_step_groups(pieces: DataFrame, tokens: int = STEP_TOKENS) -> DataFrame:
    """Adds step_group, from 0, to pieces(sequence_id, offset, sequence_tokens, task, nth).

    nth numbers the windows of one size in a task. With the number of such windows in each task, every window of the table
    gets its rank by falling size; windows are dealt by it, back and forth, so that groups weigh nearly the same and hold
    the same mix of sizes.
    """
    counts = pieces.where("offset = 0").groupBy("task", "sequence_tokens").agg(F.count("*").alias("n"))
    sizes = counts.groupBy("sequence_tokens").agg(F.sum("n").alias("n")).orderBy(F.desc("sequence_tokens")).collect()  # a row for each size
    groups = max(1, round(sum(r.sequence_tokens * r.n for r in sizes) / tokens))
    larger = dict(zip((r.sequence_tokens for r in sizes), accumulate((r.n for r in sizes), initial=0)))
    before = F.sum("n").over(Window.partitionBy("sequence_tokens").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    start = F.coalesce(before, F.lit(0)) + F.element_at(F.create_map(*(F.lit(x) for pair in (larger or {0: 0}).items() for x in pair)), F.col("sequence_tokens"))
    rank = F.col("rank_before") + F.col("nth")
    lap, place = F.floor(rank / groups), rank % groups
    starts = counts.select("task", "sequence_tokens", start.alias("rank_before"))
    return pieces.join(starts, ["task", "sequence_tokens"]).withColumn("step_group", F.when(lap % 2 == 1, groups - 1 - place).otherwise(place))


def packed_sequences(docs: DataFrame, tokenizer_file: str, end_id: int = 1, tiers: tuple[int, ...] = TIERS,
                     id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece: id_col, start, length, ids_crc32, doc_tokens, sequence_id, offset, sequence_tokens, step_group.

    A document is the token ids of its whole text, then end_id; a null or empty text is end_id alone. `with_ids` adds the
    piece's token ids. Rows without an id and repeated rows are packed like any other.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    measures = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "task", "nth"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        keys, held, lengths, tokens, done, by_size = [], [], [], 0, 0, Counter()

        def flush() -> pa.RecordBatch:
            ids, length = np.concatenate(held), np.concatenate(lengths)
            pieces, sizes = pack(length.tolist(), tiers)
            nth = []
            for size in sizes:
                nth.append(by_size[size])
                by_size[size] += 1
            doc, start, used, window, offset = np.array(pieces, np.int64).T
            place = (np.cumsum(length) - length)[doc] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(place.tolist(), (place + used).tolist())]
            columns = [pa.chunked_array(keys).combine_chunks().take(pa.array(doc)), start, used, crc, length[doc], (task << 32) + done + window, offset,
                       np.array(sizes)[window], np.full(len(doc), task), np.array(nth)[window]]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(used)]), pa.int32()), ids[runs(place, used)]))
            windows.append(len(sizes))
            return pa.record_batch(columns, names=["id", *measures] + ["ids"] * with_ids)

        for rows, data, at in text_chunks(batches, size=TEXT_BYTES):
            windows = []
            ids, first = word_tokenizer(tokenizer_file).encode(data, at)
            keys.append(rows.column("id"))
            held.append(np.insert(ids, first[1:], end_id).astype("<i4"))
            lengths.append(np.diff(first) + 1)
            tokens += len(held[-1])
            if tokens >= POOL_TOKENS:
                yield flush()
                keys, held, lengths, tokens, done = [], [], [], 0, done + windows[-1]
        if held:
            yield flush()

    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    fields = ", ".join(f"{n} bigint" for n in measures) + ", ids array<int>" * with_ids
    # Written before it is read twice, for the counts and for the result, so that no text is encoded again.
    pieces = with_step_groups(written(docs.sparkSession, picked.mapInArrow(packed, f"id {kind}, {fields}"), "packed_pieces"))
    return pieces.select(F.col("id").alias(id_col), *measures[:-2], "step_group", *["ids"] * with_ids)
