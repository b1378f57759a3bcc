"""Scores texts with a language model of words and word pairs learnt from the corpus.

Counts cover all learning texts. The model keeps them, rounded to powers of two, in a log-frequency Bloom filter: an
n-gram with count c is entered once for each level up to log2(c), and a lookup probes one level after another until one
is missing. The filter grows with the number of entries. Where it is too big for one broadcast, its segments are sent in
groups, and the texts are read once for each group; the levels found are added up in each text.

Beside it stands the exact add-one unigram score. Frequent words are looked up in a small broadcast table, rare ones
are joined with the table of counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rocznik.llm.storage import written
from rocznik.llm.text import ASCII_LOWER, find_words, mixed, prefix_hashes, range_hashes, text_bytes, text_chunks

#: Key of the token that ends every text.
END = np.uint64(0x5851F42D4C957F2D)
#: Least number of segments; there are more once each would need over MAX_SEGMENT_BITS.
SEGMENTS = 256
MAX_SEGMENT_BITS = 1 << 21
#: Segments in one broadcast: 128 MB at most.
GROUP_SEGMENTS = 512
_BITS_PER_ENTRY = 8
#: Words that the exact table holds at most.
FREQUENT_WORDS = 200_000
#: Weight of the word pair against the single word.
PAIR_WEIGHT = 0.7
_COUNT_AT_ONCE = 1 << 22


def tokens(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens, A-Z lower-cased, with END after each text, and where each text starts among them."""
    data = ASCII_LOWER[data]
    words = find_words(data, at)
    keys = range_hashes(prefix_hashes(data), words.start, words.end)
    return np.insert(keys, words.first[1:], END), words.first + np.arange(len(at))


def pair_keys(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Key of each token with the one before it; a text's first token follows END."""
    before = np.concatenate([[END], keys[:-1]])
    before[first[:-1]] = END
    return mixed(before * np.uint64(3) + keys)


def ngram_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(pair BOOLEAN, key, n): how often each word and each word pair occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def combined() -> Iterator[pa.RecordBatch]:
            for pair in (False, True):
                key, n = np.unique(np.concatenate([x[pair] for x in held]), return_counts=True)
                yield pa.record_batch([np.full(len(key), pair), key.view(np.int64), n], names=["pair", "key", "n"])

        held, size = [], 0
        for _, data, at in text_chunks(batches):
            keys, first = tokens(data, at)
            held.append((keys, pair_keys(keys, first)))
            size += len(keys)
            if size > _COUNT_AT_ONCE:
                yield from combined()
                held, size = [], 0
        if held:
            yield from combined()

    parts = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(counted, "pair boolean, key bigint, n bigint")
    return parts.groupBy("pair", "key").agg(F.sum("n").alias("n"))


#: Middle of the range of counts that each level stands for; 0 for level 0.
_LEVEL_COUNTS = np.concatenate([[0.0, 1.0], 1.4 * np.exp2(np.arange(1, 64))])


class LogCountFilter(NamedTuple):
    """A group of the filter's segments; every n-gram has all its bits in the segment that its key's upper half names."""

    bits: np.ndarray  # one row of bytes for each segment of the group
    first: int  # the group's first segment
    segments: int  # of all groups

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each key: 0 if unknown or of another group, else 1 + floor(log2(count)), or more in rare cases of chance."""
        segment = _segment(keys, self.segments) - self.first
        open_, level = np.flatnonzero((segment >= 0) & (segment < len(self.bits))), 1
        out, held, row_bytes = np.zeros(len(keys), np.uint8), self.bits.reshape(-1), self.bits.shape[1]
        keys, start = keys[open_], segment[open_] * row_bytes
        while len(open_) and level < 64:
            found = np.ones(len(open_), np.uint8)
            for place in _bit_places(keys, level, row_bytes * 8):
                found &= held[start + (place >> 3)] >> (place & 7).astype(np.uint8)
            more = np.flatnonzero(found)
            open_, keys, start = open_[more], keys[more], start[more]
            out[open_] = level
            level += 1
        return out


def _segment(keys: np.ndarray, segments: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def _bit_places(keys: np.ndarray, level: int | np.ndarray, size: int) -> list[np.ndarray]:
    spread = mixed(keys + np.asarray(level, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return [((spread >> np.uint64(s)) & np.uint64(size - 1)).astype(np.int64) for s in (0, 21, 42)]


def build_filter(counts: DataFrame) -> Iterator[LogCountFilter]:
    """The filter of counts(key, n), one group of segments after another. Each segment is built by one task."""
    level = F.floor(F.log2("n")).cast("int") + 1
    needed = max(1, counts.agg(F.sum(level)).first()[0] or 0) * _BITS_PER_ENTRY
    segments = max(SEGMENTS, -(-needed // MAX_SEGMENT_BITS))
    size = min(MAX_SEGMENT_BITS, 1 << max(6, int(np.ceil(np.log2(needed / segments)))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built: dict[int, np.ndarray] = {}
        for batch in batches:
            keys, levels = batch.column("key").to_numpy().view(np.uint64), batch.column("level").to_numpy()
            every = np.repeat(np.arange(len(keys)), levels)
            step = np.arange(len(every)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
            row, places = _segment(keys, segments)[every], _bit_places(keys[every], step, size)
            for segment in np.unique(row):
                own = built.setdefault(int(segment), np.zeros(size, bool))
                for place in places:
                    own[place[row == segment]] = True
        for segment, own in built.items():
            yield pa.record_batch([[segment], [np.packbits(own, bitorder="little").tobytes()]], names=["segment", "bits"])

    segment = F.shiftrightunsigned(F.shiftrightunsigned("key", 32) * F.lit(segments), 32)
    built = counts.select("key", level.alias("level")).repartition(segment).mapInArrow(build, "segment bigint, bits binary")
    if segments > GROUP_SEGMENTS:
        built = written(counts.sparkSession, built, "ngram_filter")
    for first in range(0, segments, GROUP_SEGMENTS):
        bits = np.zeros((min(GROUP_SEGMENTS, segments - first), size // 8), np.uint8)
        for row in built.where(F.col("segment").between(first, first + len(bits) - 1)).collect():
            bits[row.segment - first] = np.frombuffer(row.bits, np.uint8)
        yield LogCountFilter(bits, first, segments)


def _token_levels(model: LogCountFilter, part: pa.RecordBatch, keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Levels of each token and of its pair, a row for each token, with those that earlier groups found."""
    levels = np.empty((len(keys), 2), np.uint8)
    for column, ngrams in enumerate((keys, pair_keys(keys, first))):
        one, which = np.unique(ngrams, return_inverse=True)  # frequent ones have most levels, and occur many times
        levels[:, column] = model.levels(one)[which]
    found, _ = text_bytes(part.column("levels"))
    return levels + found.reshape(-1, 2) if len(found) else levels


def _with_levels(rows: DataFrame, group: Broadcast) -> DataFrame:
    """The rows, with what one group of the filter holds added to their levels."""

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, at in text_chunks(batches):
            keys, first = tokens(data, at)
            levels = _token_levels(group.value, part, keys, first)
            held = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer((2 * first).astype(np.int32)), pa.py_buffer(levels.tobytes())])
            yield part.set_column(part.schema.get_field_index("levels"), "levels", held)

    return rows.mapInArrow(probed, rows.schema)


def _frequent(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys, sorted, and counts of the words above the count at which FREQUENT_WORDS words remain."""
    level = F.floor(F.log2("n") * 8).cast("int")
    total, least = 0, 1 << 30
    for row in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > FREQUENT_WORDS:
            break
        least = row.level
    table = words.where(level >= least).select("key", "n").toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["n"].to_numpy()[order]


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, learns, n_tokens, n_known, train_tokens, base_score, score) for every row of docs.

    Words are runs of non-blank characters, A-Z lower-cased; every text ends in one more token. Counts come from the rows
    for which `learns` is true. base_score is the exact add-one unigram log10 probability, score that of the pair model.
    A null text is that last token alone. Without learning rows every token is unknown.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learns, F.lit(False)).alias("learns"), F.col(text_col).cast("string").alias("text"))
    counts = written(spark, ngram_counts(rows.where("learns")), "ngram_counts")
    words = counts.where("not pair").select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    rows = rows.withColumn("levels", F.lit(None).cast("binary"))
    groups = build_filter(counts)
    model = next(groups)
    for following in groups:
        group = spark.sparkContext.broadcast(model)
        rows = written(spark, _with_levels(rows, group), "ngram_levels")
        group.unpersist()
        model = following
    held = spark.sparkContext.broadcast((model, *_frequent(words)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, known_n = held.value
        for part, data, at in text_chunks(batches):
            keys, first = tokens(data, at)
            one, which = np.unique(keys, return_inverse=True)
            single, pair = _LEVEL_COUNTS[_token_levels(model, part, keys, first)].T
            history = np.roll(single, 1)  # the last token is END, as before every text
            single = (single + 0.5) / (total + 0.5 * distinct + 1)
            weight = np.where(history > 0, PAIR_WEIGHT, 0.0)  # nothing is known of what follows an unknown word
            chance = weight * pair / np.maximum(np.maximum(history, pair), 1) + (1 - weight) * single

            place = np.minimum(np.searchsorted(known, one), max(0, len(known) - 1))
            exact = np.where(known[place] == one, known_n[place], 0) if len(known) else np.zeros(len(one), np.int64)
            exact = exact[which]
            rare = np.flatnonzero(exact == 0)
            rare_at = np.searchsorted(rare, first)
            yield pa.record_batch([
                part.column("id"), part.column("learns"), np.diff(first), np.add.reduceat(exact > 0, first[:-1], dtype=np.int64),
                np.add.reduceat(np.log10(exact + 1), first[:-1]), np.add.reduceat(np.log10(chance), first[:-1]),
                pa.ListArray.from_arrays(pa.array(rare_at, pa.int32()), pa.array(keys[rare].view(np.int64)))],
                names=["id", "learns", "n_tokens", "n_known", "base", "score", "rare"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(scored, f"id {kind}, learns boolean, n_tokens bigint, n_known bigint, base double, score double, rare array<bigint>")
    found = written(spark, found.withColumn("row", F.monotonically_increasing_id()), "scored_texts")
    rare = found.select("row", F.explode("rare").alias("key")).join(words, "key").groupBy("row").agg(
        F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_base"))
    out = found.drop("rare").join(rare, "row", "left").na.fill(0, ["rare_known", "rare_base"])
    return out.select(F.col("id").alias(id_col), "learns", "n_tokens", (F.col("n_known") + F.col("rare_known")).alias("n_known"),
                      F.lit(total).cast("long").alias("train_tokens"),
                      (F.col("base") + F.col("rare_base") - F.col("n_tokens") * F.log10(F.lit(total + distinct + 1.0))).alias("base_score"), "score")
