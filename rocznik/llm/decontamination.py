"""Finds benchmark items inside a corpus by suffix arrays over shards of it.

The corpus is cut into shards of about a megabyte, whole texts each. A shard's suffix array orders all its suffixes word by
word, so the places that continue with given words form one interval of it. Every suffix of every benchmark item is searched
for in each shard: binary searches narrow its interval word by word until nothing is left. The interval at `window` words
holds every place of that window, and the last interval that is not empty holds the longest verbatim match.

Shards are searched where the texts are, so nothing is shuffled. The benchmark is read in blocks of bounded size; each block
is sent to the workers and takes one pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rocznik.llm.storage import written
from rocznik.llm.text import ASCII_LOWER, Words, find_words, prefix_hashes, range_hashes, text_bytes, text_chunks

WINDOW = 10
#: Bytes of benchmark text that one pass searches for.
BLOCK_BYTES = 16 << 20

_BYTE = np.arange(256)
#: Bytes that end a word, once A-Z are lower-case: all ASCII but digits and letters.
NO_WORD = (_BYTE < 128) & ~np.isin(_BYTE, [*range(48, 58), *range(97, 123)])


class Block(NamedTuple):
    """Benchmark items as word numbers, and the suffixes of them that begin with a window."""

    vocabulary: np.ndarray  # hashes of the items' words, sorted; word number i stands for entry i - 1
    symbols: np.ndarray  # word numbers of all items, with a 0 after each
    suffix: np.ndarray  # where each suffix starts in symbols
    size: np.ndarray  # words of the window that it begins with
    kind: np.ndarray  # equal windows have the same kind
    items: list[str]
    kind_first: np.ndarray  # items of kind k are kind_items[kind_first[k] : kind_first[k + 1]]
    kind_items: np.ndarray


def _word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[Words, np.ndarray]:
    data = ASCII_LOWER[data]
    words = find_words(data, at, NO_WORD)
    return words, range_hashes(prefix_hashes(data), words.start, words.end)


def make_block(items: list[tuple[str, str | None]], window: int) -> Block:
    """An item of fewer words than the window is one window; one without words is none."""
    words, hashes = _word_hashes(*text_bytes(pa.array([text for _, text in items], pa.string())))
    vocabulary, number = np.unique(hashes, return_inverse=True)
    count = np.diff(words.first)
    item = np.repeat(np.arange(len(items)), count)
    symbols = np.zeros(len(hashes) + len(items), np.int64)
    place = np.arange(len(hashes)) + item
    symbols[place] = number + 1
    left = words.first[item + 1] - np.arange(len(hashes))
    size = np.minimum(window, count[item])
    begins = np.flatnonzero(left >= size)
    suffix, size, item = place[begins], size[begins], item[begins]
    content = range_hashes(prefix_hashes(symbols.astype(np.uint64)), suffix, suffix + size)
    kind = np.unique(np.stack([content.view(np.int64), size]), axis=1, return_inverse=True)[1].ravel() if len(suffix) else suffix
    pairs = np.unique(np.stack([kind, item]), axis=1)
    first = np.searchsorted(pairs[0], np.arange(kind.max(initial=-1) + 2))
    return Block(vocabulary, symbols, suffix, size, kind, [key for key, _ in items], first, pairs[1])


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in order of their first `depth` symbols: known orders are doubled until they reach that far."""
    rank, span = symbols, 1
    while span < depth and len(symbols):
        rank = np.unique(rank * (rank.max() + 2) + np.append(rank[span:] + 1, np.zeros(min(span, len(rank)), np.int64)), return_inverse=True)[1]
        span *= 2
    return np.argsort(rank, kind="stable")


def _bisect(symbols: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, wanted: np.ndarray, right: bool) -> np.ndarray:
    """For each interval of the suffix array, the first place whose symbol at `depth` is not below (or is above) the wanted one."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        found = symbols[order[middle] + depth]
        below = found <= wanted[open_] if right else found < wanted[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
    return low


def search(block: Block, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows in a shard: kind, place and words of each occurrence; and for each place the longest match from there."""
    longest = int(np.diff(np.flatnonzero(np.append(0, block.symbols) == 0)).max(initial=1))
    order = suffix_array(symbols, longest)
    padded = np.append(symbols, np.zeros(longest + 1, np.int64))
    best = np.zeros(len(symbols), np.int64)
    one_of = np.unique(block.kind, return_index=True)[1]
    stands_for = np.zeros(len(block.suffix), bool)
    stands_for[one_of] = True  # equal windows have equal places
    found = [np.zeros((3, 0), np.int64)]
    active, depth = np.arange(len(block.suffix)), 0
    low, high = np.zeros(len(active), np.int64), np.full(len(active), len(symbols))
    while len(active):
        wanted = block.symbols[block.suffix[active] + depth]
        low, high = (_bisect(padded, order, low, high, depth, wanted, right) for right in (False, True))
        stays = (low < high) & (wanted > 0)
        active, low, high, depth = active[stays], low[stays], high[stays], depth + 1
        whole = np.flatnonzero((block.size[active] == depth) & stands_for[active])
        number = high[whole] - low[whole]
        at = np.repeat(low[whole] - np.cumsum(number) + number, number) + np.arange(number.sum())
        found.append(np.stack([np.repeat(block.kind[active[whole]], number), order[at], np.full(len(at), depth)]))
        far = block.size[active] <= depth
        edges = np.bincount(low[far], minlength=len(order) + 1) - np.bincount(high[far], minlength=len(order) + 1)
        best[order[np.cumsum(edges[:-1]) > 0]] = depth
    kind, place, size = np.concatenate(found, axis=1)
    return kind, place, size, best


def _lists(owner: np.ndarray, rows: int, values: pa.Array) -> pa.ListArray:
    """One list for each row, of the values that it owns; owners are in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), values)


def _searched(batches: Iterator[pa.RecordBatch], block: Block, with_text: bool) -> Iterator[pa.RecordBatch]:
    shortest = int(block.size.min(initial=1 << 30))
    for rows, data, at in text_chunks(batches):
        words, hashes = _word_hashes(data, at)
        size, count = len(hashes), np.diff(words.first)
        text = np.repeat(np.arange(rows.num_rows), count)
        number = np.searchsorted(block.vocabulary, hashes)
        known = block.vocabulary[np.minimum(number, len(block.vocabulary) - 1)] == hashes if len(block.vocabulary) else np.zeros(size, bool)
        # A match consists of the benchmark's words alone. So only stretches of such words, long enough for a window, are sorted.
        opens = np.flatnonzero(known & ~(np.append(False, known[:-1]) & np.append(False, text[1:] == text[:-1])[:size]))
        run = np.cumsum(np.bincount(opens, minlength=size)[:size]) - 1
        kept = np.flatnonzero(known)
        kept = kept[np.bincount(run[kept], minlength=1)[run[kept]] >= shortest] if len(kept) else kept
        place = np.arange(len(kept)) + np.cumsum(np.append(0, run[kept][1:] != run[kept][:-1]))[: len(kept)]
        symbols = np.zeros(place[-1] + 2 if len(place) else 0, np.int64)
        symbols[place] = number[kept] + 1
        word_at = np.zeros(len(symbols), np.int64)
        word_at[place] = kept
        kind, start, length, best = search(block, symbols)

        start = word_at[start]
        before = rows.column("hits")  # of blocks searched before
        old = np.repeat(np.arange(rows.num_rows), before.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        spans = before.flatten()
        old_start = spans.field("start").to_numpy(zero_copy_only=False) + words.first[old]
        cover = np.zeros(size + 1, np.int64)
        np.add.at(cover, np.append(start, old_start), 1)
        np.subtract.at(cover, np.append(start + length, old_start + spans.field("words").to_numpy(zero_copy_only=False)), 1)
        hit = np.cumsum(cover[:size]) > 0
        near = np.append(False, hit[:-1])[:size] & np.append(False, text[1:] == text[:-1])[:size]
        span = np.flatnonzero(hit & ~near)
        span_words = np.bincount(np.cumsum(hit & ~near)[hit] - 1, minlength=len(span))

        pair = np.unique(text[start] * len(block.kind_first) + kind)
        owner, kind = np.divmod(pair, len(block.kind_first))
        number = block.kind_first[kind + 1] - block.kind_first[kind]
        item = block.kind_items[np.repeat(block.kind_first[kind] - np.cumsum(number) + number, number) + np.arange(number.sum())]
        owner, item = np.divmod(np.unique(np.repeat(owner, number) * max(1, len(block.items)) + item), max(1, len(block.items)))
        most = np.zeros(rows.num_rows, np.int64)
        np.maximum.at(most, text[word_at[place]], best[place])
        hits = pa.StructArray.from_arrays([pa.array(span - words.first[text[span]]), pa.array(span_words.astype(np.int64))], names=["start", "words"])
        yield pa.record_batch([
            rows.column("row"), rows.column("text") if with_text else pa.nulls(rows.num_rows, pa.string()), pa.array(count.astype(np.int64)),
            pa.array(np.bincount(text[hit], minlength=rows.num_rows).astype(np.int64)), _lists(text[span], rows.num_rows, hits),
            _lists(owner, rows.num_rows, pa.array(block.items, pa.string()).take(pa.array(item))), pa.array(most),
        ], names=["row", "text", "n_words", "n_hit", "hits", "found", "longest"])


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, limit: int) -> Iterator[list[tuple[str, str | None]]]:
    held, size = [], 0
    for key, text in benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col).cast("string")).toLocalIterator():
        if held and size > limit:
            yield held
            held, size = [], 0
        held.append((key, text))
        size += len(text or "")
    yield held


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", with_text: bool = True, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every row of docs with what it shares with benchmark items.

    n_words counts words, runs of letters, digits and characters outside ASCII, whatever the case of A-Z. n_hit counts those
    inside a stretch of `window` words that an item has too; an item of fewer words counts as a whole. hits holds the stretches
    (first word, words), items the ids of the items as text, sorted, once each, and longest the words of the longest verbatim match.

    Null texts have no words, items without words match nothing, and a null item id is an empty one. Repeated rows stay, empty
    tables give no matches, and columns of docs that have the name of a result are replaced.
    """
    spark, results = docs.sparkSession, ["n_words", "n_hit", "hits", "items", "longest"]
    docs = docs.drop(*[c for c in results if c != text_col])
    others = [c for c in docs.columns if c != text_col]
    none = "array<struct<start:bigint,words:bigint>>"
    rows = docs.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in others)).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"),
                       F.array().cast(none).alias("hits"), F.array().cast("array<string>").alias("items"), F.lit(0).cast("long").alias("longest"))
    kind = rows.schema["row"].dataType.simpleString()
    blocks = _blocks(benchmark, item_col, item_text_col, block_bytes)
    block, searched = next(blocks), False
    while block is not None:
        following = next(blocks, None)
        if searched:
            rows = written(spark, rows, "searched_texts")
        sent = spark.sparkContext.broadcast(make_block(block, window))
        keeps = with_text or following is not None
        passed = rows.select(F.struct("row", "items", "longest").alias("row"), "text", "hits").mapInArrow(
            lambda batches, sent=sent, keeps=keeps: _searched(batches, sent.value, keeps),
            f"row struct<row:{kind},items:array<string>,longest:bigint>, text string, n_words bigint, n_hit bigint, hits {none}, found array<string>, longest bigint")
        rows = passed.select("row.row", "text", "n_words", "n_hit", "hits", F.array_union("row.items", "found").alias("items"),
                             F.greatest("row.longest", "longest").alias("longest"))
        block, searched = following, True
    kept = [F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns if with_text or c != text_col]
    return rows.select(*kept, "n_words", "n_hit", "hits", F.array_sort("items").alias("items"), "longest")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that share no window with any item; columns as in docs."""
    return benchmark_matches(docs, benchmark, **options).where("n_hit = 0").select([f"`{c}`" for c in docs.columns])
