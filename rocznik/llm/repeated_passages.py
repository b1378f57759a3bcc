"""Removes passages that occur more than once in a corpus, wherever they stand, by suffix arrays over shards.

Every string of `length` bytes is assigned to an anchor: the rarest-looking short string inside it by hash. Equal
strings have equal anchors, so only texts around anchors that occur twice can hold a repeat. Around each such anchor,
equal surroundings are kept once with their count. Where surroundings differ, they go into the shard of their anchor,
and the shard's suffix array and common prefixes tell which strings repeat.

An anchor may have more different surroundings than one array can hold, as inside a passage that very many texts share. Their
strings are then compared in blocks of neighbouring starts. If all that a block covers occurs twice, so do its strings; if what
its strings have in common does not, none of them does; only blocks between the two are cut into smaller ones. A surrounding has
few of these, so the work grows with the number of surroundings, not with all the strings in them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rocznik.llm.storage import discard, written
from rocznik.llm.suffix_array import common_prefixes, suffix_order
from rocznik.llm.text import mixed, prefix_hashes, range_hashes, text_chunks
from rocznik.operators.joins import lookup_join

LENGTH = 400
_GRAM = 32
#: Bytes that one suffix array covers, and different surroundings of one anchor that an array may hold.
ARRAY_BYTES = 1 << 19
SHARD_SURROUNDINGS = 1024


def _anchored(data: np.ndarray, at: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with the same anchor: text, first start in it, number of starts, anchor hash, surroundings hash."""
    starts = len(data) - length + 1
    if starts < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    prefix = prefix_hashes(data)
    place = np.arange(len(data) - gram + 1)
    grams = range_hashes(prefix, place, place + gram)
    bits = np.uint64(len(data).bit_length())
    ranked = (grams >> bits << bits) | place.astype(np.uint64)  # least hash, then leftmost
    width = length - gram + 1
    padded = np.append(ranked, np.full(-len(ranked) % width, np.iinfo(np.uint64).max)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

    inside = np.zeros(starts + 1, np.int32)  # starts whose string ends in the same text
    long = at[1:] - at[:-1] >= length
    np.add.at(inside, at[:-1][long], 1)
    np.subtract.at(inside, at[1:][long] - length + 1, 1)
    start = np.flatnonzero(np.cumsum(inside[:-1]))
    text = np.searchsorted(at, start, side="right") - 1
    cut = np.flatnonzero(np.append(True, (np.diff(anchor[start]) != 0) | (np.diff(text) != 0))) if len(start) else start
    first, number = start[cut], np.diff(np.append(cut, len(start)))
    own = anchor[first]
    around = mixed(range_hashes(prefix, first, first + number + length - 1) + mixed((own - first).astype(np.uint64)))
    return text[cut], first - at[text[cut]], number, grams[own].view(np.int64), around.view(np.int64)


def _repeats_in_array(texts: list[np.ndarray], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text, which of its strings of `length` bytes occur twice or more among all texts and their copies."""
    begin = np.cumsum([0, *(len(t) + 1 for t in texts)])
    symbols = np.empty(begin[-1] + 1, np.int64)
    for i, text in enumerate(texts):  # a separator of its own ends each text, so that no prefix reaches over it
        symbols[begin[i] : begin[i + 1] - 1] = text.astype(np.int64) + len(texts) + 1
        symbols[begin[i + 1] - 1] = i + 1
    symbols[-1] = 0
    order = suffix_order(symbols)
    shared = common_prefixes(symbols, order, length) >= length
    twice = shared.copy()
    twice[order[:-1]] |= shared[order[1:]]
    return [np.ones(len(t) - length + 1, bool) if n > 1 else twice[b : b + len(t) - length + 1] for t, n, b in zip(texts, copies, begin)]


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _shard_repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of repeated strings in rows sorted by shard."""

    def sorted_out(rows: list[tuple]) -> pa.RecordBatch:
        flags = _repeats_in_array([np.frombuffer(r["bytes"], np.uint8) for r in rows], np.array([r["copies"] for r in rows]), length)
        out = [(r["anchor"], r["around"], a, b) for r, f in zip(rows, flags) for a, b in _runs(f)]
        columns = zip(*out) if out else [[]] * 4
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["anchor", "around", "from", "to"])

    held, size, shard = [], 0, None
    for batch in batches:
        for row in batch.to_pylist():
            if size > ARRAY_BYTES and row["shard"] != shard:
                yield sorted_out(held)
                held, size = [], 0
            shard = row["shard"]
            held.append(row)
            size += len(row["bytes"])
    if held:
        yield sorted_out(held)


def _block_digests(batches: Iterator[pa.RecordBatch], length: int, gram: int, width: int) -> Iterator[pa.RecordBatch]:
    """For each wanted block of `width` starts, counted from the anchor, digests of what its strings share and of all they cover.

    The latter is null where the surroundings end inside the block.
    """
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            data, block = np.frombuffer(row["bytes"], np.uint8), np.array([b["block"] for b in row["blocks"]])
            prefix, last = prefix_hashes(data), len(data) - length
            place = np.arange(last, length - gram + 1)
            zero = last + int(np.argmax(range_hashes(prefix, place, place + gram).view(np.int64) == row["anchor"])) - (length - gram)
            start, end = zero + block * width, zero + np.minimum((block + 1) * width, length - gram + 1) - 1
            used = (end >= 0) & (start <= last)
            whole = (start >= 0) & (end <= last)
            shared = range_hashes(prefix, np.where(used, end, 0), np.where(used, start + length, 0)).view(np.int64)
            covered = range_hashes(prefix, np.where(whole, start, 0), np.where(whole, end + length, 0)).view(np.int64)
            out += [(row["anchor"], row["around"], int(b), row["blocks"][i]["known"], int(shared[i]), int(covered[i]) if whole[i] else None, int(start[i]), int(end[i]) + 1)
                    for i, b in enumerate(block) if used[i]]
        columns = list(zip(*out)) if out else [[]] * 8
        names = ["anchor", "around", "block", "known", "shared", "covered", "from", "to"]
        yield pa.record_batch([pa.array(c, pa.bool_() if n == "known" else pa.int64()) for c, n in zip(columns, names)], names=names)


def _repeats_in_blocks(spark: SparkSession, spread: DataFrame, length: int, gram: int) -> DataFrame:
    """(anchor, around, from, to): runs of repeated strings among the surroundings of anchors that have very many."""
    widths = [1 << ((length - gram + 1).bit_length() - 1)]
    while length - widths[0] < gram and widths[0] > 1:
        widths[0] //= 2
    while widths[-1] > 1:
        widths.append(max(1, widths[-1] // 4))
    starts = F.octet_length("bytes") - length + 1
    found = [spread.where("copies > 1").select("anchor", "around", F.lit(0).cast("long").alias("from"), starts.cast("long").alias("to"))]
    every = F.sequence(F.lit(0), F.lit((length - gram) // widths[0])).cast("array<bigint>")
    known = F.col("copies") > 1
    wanted = spread.select("anchor", "around", F.transform(every, lambda b: F.struct(b.alias("block"), known.alias("known"))).alias("blocks"))
    fields = "anchor bigint, around bigint, block bigint, known boolean, shared bigint, covered bigint, from bigint, to bigint"
    for width, next_width in zip(widths, [*widths[1:], 1]):
        rows = written(spark, spread.select("anchor", "around", "bytes").join(wanted, ["anchor", "around"]).mapInArrow(
            lambda batches, width=width: _block_digests(batches, length, gram, width), fields), "blocks_of_strings")
        sharing = rows.groupBy("anchor", "block", "shared").agg(F.count("*").alias("sharing")).where("sharing > 1")
        covering = rows.where("covered is not null").groupBy("anchor", "block", "covered").agg(F.count("*").alias("covering"), F.min("around").alias("one")).where("covering > 1")
        rows = lookup_join(lookup_join(rows, sharing, ["anchor", "block", "shared"], "inner"), covering, ["anchor", "block", "covered"], "left")
        rows = written(spark, rows, "compared_blocks")
        found.append(rows.where("covering is not null and not known").select("anchor", "around", "from", "to"))
        if width == 1:
            break
        # One of several equal blocks goes on, for others that are equal to a part of it.
        open_ = rows.where("covering is null or (around = one and covering < sharing)")
        ratio = width // next_width
        parts = F.explode(F.sequence(F.col("block") * ratio, F.col("block") * ratio + ratio - 1)).alias("block")
        wanted = open_.select("anchor", "around", (F.col("known") | F.col("covering").isNotNull()).alias("known"), parts).groupBy("anchor", "around").agg(
            F.collect_list(F.struct("block", "known")).alias("blocks"))
    return reduce(DataFrame.unionByName, found)


def repeated_ranges(docs: DataFrame, length: int = LENGTH, text_col: str = "text", shard_surroundings: int = SHARD_SURROUNDINGS) -> DataFrame:
    """(text_key, text_bytes, first, last): byte ranges of each different text covered by repeated strings; they may overlap.

    text_key and text_bytes are the text's hash and length in bytes. Texts without a repeat have no row.
    """
    spark, gram = docs.sparkSession, min(_GRAM, length)
    texts = docs.select(F.xxhash64(F.col(text_col).cast("string")).alias("text_key"), F.col(text_col).cast("string").alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_chunks(batches):
            text, first, number, anchor, around = _anchored(data, at, length, gram)
            yield pa.record_batch([rows.column("text_key").take(pa.array(text)), np.diff(at)[text], first, number, anchor, around],
                                  names=["text_key", "text_bytes", "first", "number", "anchor", "around"])

    places = written(spark, texts.mapInArrow(anchors, "text_key bigint, text_bytes bigint, first bigint, number bigint, anchor bigint, around bigint"), "anchors")
    twice = places.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("differ")).where("n > 1")
    twice = written(spark, places.join(twice.drop("n"), "anchor"), "anchors_met_twice")
    discard(places)
    covered = lambda first, number: (F.col("first") + first, F.col("first") + first + number + length - 1)
    whole = covered(F.lit(0), F.col("number"))

    # One text stands for all that have the same surroundings of an anchor.
    kinds = twice.where("differ").groupBy("anchor", "around").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_key", "text_bytes", "first", "number")).alias("at"))
    shards = kinds.groupBy("anchor").agg(F.ceil(F.count("*") / shard_surroundings).cast("int").alias("shards"))
    wanted = kinds.select("anchor", "around", "copies", "at.*").groupBy("text_key", "text_bytes").agg(
        F.collect_list(F.struct("anchor", "around", "copies", "first", "number")).alias("wanted"))
    binary = F.col("text").cast("binary")
    cut = lambda w: F.struct(w["anchor"].alias("anchor"), w["around"].alias("around"), w["copies"].alias("copies"),
                             F.substring(binary, w["first"].cast("int") + 1, (w["number"] + length - 1).cast("int")).alias("bytes"))
    held = texts.withColumn("text_bytes", F.octet_length("text").cast("long")).join(wanted, ["text_key", "text_bytes"])
    held = held.select(F.explode(F.transform("wanted", cut)).alias("w")).select("w.*").dropDuplicates(["anchor", "around"])
    held = held.join(shards, "anchor").withColumn("shard", F.xxhash64("anchor", F.pmod("around", "shards")))
    held = written(spark, held, "surroundings")

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # given a number, Spark does not merge shards into fewer tasks
    found = held.where("shards = 1").repartition(tasks, "shard").sortWithinPartitions("shard").drop("shards").mapInArrow(
        lambda batches: _shard_repeats(batches, length), "anchor bigint, around bigint, from bigint, to bigint")
    spread = held.where("shards > 1")
    if not spread.isEmpty():
        found = found.unionByName(_repeats_in_blocks(spark, spread, length, gram))
    found = found.distinct()
    mixed_ranges = twice.where("differ").join(found, ["anchor", "around"]).select(
        "text_key", "text_bytes", (F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to") + length - 1).alias("last"))
    same_ranges = twice.where("not differ").select("text_key", "text_bytes", whole[0].alias("first"), whole[1].alias("last"))
    return same_ranges.unionByName(mixed_ranges).distinct()


def without_repeats(docs: DataFrame, length: int = LENGTH, text_col: str = "text", with_text: bool = True,
                    shard_surroundings: int = SHARD_SURROUNDINGS) -> DataFrame:
    """Every row of docs with n_bytes, n_removed, n_spans, kept_sha256, and the kept text in place of the old one.

    A byte is removed if a string of `length` bytes that covers it also starts anywhere else, in the same text or
    another; copies of a text count. n_spans is the number of stretches removed. A null text is an empty one. The kept text
    leaves out what a cut leaves of a character; the digest covers every kept byte. Without `with_text` it has no text.
    Columns of docs that have the name of a measure are replaced.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept_sha256")
    names = [c for c in docs.columns if c != text_col]
    ranges = repeated_ranges(docs, length, text_col, shard_surroundings).groupBy("text_key", "text_bytes").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumns({"text_key": F.xxhash64("text"), "text_bytes": F.octet_length("text").cast("long")})
    joined = rows.join(ranges, ["text_key", "text_bytes"], "left").select("row", "text", "ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, at in text_chunks(batches):
            out = []
            for i, ranges in enumerate(part.column("ranges").to_pylist()):
                text, kept, end, spans = data[at[i] : at[i + 1]].tobytes(), [], 0, 0
                for r in ranges or []:
                    if r["first"] > end or not spans:
                        kept.append(text[end : r["first"]])
                        spans += 1
                    end = max(end, r["last"])
                kept = b"".join([*kept, text[end:]])
                out.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore") if with_text else None))
            n, removed, spans, digest, text = zip(*out)
            yield pa.record_batch([part.column("row"), pa.array(n), pa.array(removed), pa.array(spans), pa.array(digest), pa.array(text, pa.string())],
                                  names=["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    kind = joined.schema["row"].dataType.simpleString()
    done = joined.mapInArrow(cut, f"row {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, text string")
    measures = [F.col(c) for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")]
    kept = [F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns if with_text or c != text_col]
    return done.select(*kept, *measures)
