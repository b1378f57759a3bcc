"""Near-duplicate documents by SimHash fingerprints, searched with the generalised pigeonhole principle.

A fingerprint has 64 bits; two documents are linked when at most `max_bits` of them differ. Correlated bits are
put into the same partition and every partition gets its own threshold, chosen so that the expected work is
least. Two fingerprints within `max_bits` agree, in at least one partition, on all but that partition's threshold
of bits, so they meet in a bucket there. No pair within the distance is missed, whatever partitions are chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rocznik.llm.components import LinkFolder, connected_components
from rocznik.llm.storage import saved
from rocznik.llm.text import ASCII_LOWER, find_words, mixed, text_chunks

BITS = 64
SHINGLE_SEED = 42
#: Work of sending one bucket entry through a shuffle, in comparisons of two fingerprints.
ENTRY_COST = 300
#: Buckets with more fingerprints than this are linked through shared midpoints, not compared.
MAX_BUCKET = 20_000


def _fingerprint(shingles: list[bytes]) -> int:
    if not shingles:
        return 0
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SHINGLE_SEED) for s in shingles), "<u8", len(shingles))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, fingerprint BIGINT) for every row, in one pass without a shuffle.

    Words are runs of non-blank characters, A-Z lower-cased; each run of `shingle_words` words counts as often as
    it occurs. A text with fewer words is one shingle; one without words (or null) has fingerprint 0.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_chunks(batches, "text"):
            data = ASCII_LOWER[data]
            words = find_words(data, at)
            # Words joined by single blanks: keep word bytes and the first separator after each word.
            keep = np.zeros(len(data) + 1, np.int32)
            keep[words.start] += 1
            np.subtract.at(keep, words.end, 1)
            inside = np.cumsum(keep[:-1]).astype(bool)
            length = words.end - words.start
            begin = np.concatenate([[0], np.cumsum(length + 1)])
            joined = np.full(begin[-1], 32, np.uint8)
            letters = np.ones(begin[-1], bool)
            letters[begin[1:] - 1] = False
            joined[letters] = data[inside]
            line, begin = joined.tobytes(), begin.tolist()
            out = np.zeros(rows.num_rows, np.uint64)
            for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                last = max(a + 1, b - shingle_words + 1) if b > a else a
                out[i] = _fingerprint([line[begin[k] : begin[min(k + shingle_words, b)] - 1] for k in range(a, last)])
            yield pa.record_batch([rows.column("id"), pa.array(out.view(np.int64))], names=[id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return picked.mapInArrow(hashed, f"`{id_col}` {kind}, fingerprint bigint")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and the 64 x 64 matrix that counts how often two bits are both set."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            x = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            for i in range(0, len(x), 1 << 14):
                bits = np.unpackbits(x[i : i + (1 << 14)].view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
                both += bits.T @ bits
            total += len(x)
        yield pa.record_batch([[total], [both.ravel().tolist()]], names=["n", "both"])

    parts = prints.select("fingerprint").mapInArrow(counted, "n bigint, both array<double>")
    sums = parts.select("n", F.posexplode("both")).groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("c")).collect()
    both = np.zeros(BITS * BITS)
    for row in sums:
        both[row.pos] = row.c
    return (sums[0].n if sums else 0), both.reshape(BITS, BITS)


def correlated_partitions(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Bits dealt into `parts` partitions of near equal width; each next bit is the one most correlated with its partition."""
    mean = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    tied = np.abs(both / max(n, 1) - np.outer(mean, mean)) / np.outer(spread, spread)
    left, out = set(range(BITS)), []
    for k in range(parts):
        group = [min(left, key=lambda b: (spread[b], b))]
        left.remove(group[0])
        while len(group) < len(range(k, BITS, parts)):
            group.append(max(left, key=lambda b: (tied[b, group].sum(), -b)))
            left.remove(group[-1])
        out.append(sorted(group))
    return out


def allocate(n: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """Partitions with their thresholds: the cheapest split for the estimated number of candidates.

    The thresholds of m partitions must sum to max_bits - m + 1, where -1 leaves a partition out. For each m, dynamic
    programming picks them by bucket entries to shuffle plus pairs expected to meet, from each bit's own statistics.
    """
    mean = np.diag(both) / max(n, 1)
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for parts in range(1, max_bits + 2):
        groups = correlated_partitions(n, both, parts)
        plans = {0: (0.0, [])}  # thresholds so far, each raised by one -> (cost, thresholds)
        for group in groups:
            differ = np.array([1.0])  # chance that two fingerprints differ in k bits of the group
            for p in 2 * mean[group] * (1 - mean[group]):
                differ = np.convolve(differ, [1 - p, p])
            grown: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in plans.items():
                for t in range(-1, max_bits - used + 1):
                    if t > len(group):
                        continue
                    masks = comb(len(group), t) if t >= 0 else 0
                    meet = sum(differ[d] * comb(len(group) - d, t - d) for d in range(t + 1))
                    entry = (cost + n * masks * ENTRY_COST + n * n / 2 * meet, [*chosen, t])
                    if entry < grown.get(used + t + 1, (np.inf, [])):
                        grown[used + t + 1] = entry
            plans = grown
        cost, chosen = plans.get(max_bits + 1, (np.inf, []))
        if cost < best[0]:
            best = (cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0])
    return best[1]


def _bucket_masks(plan: list[tuple[list[int], int]]) -> list[int]:
    """For each partition, every way to leave out as many of its bits as its threshold."""
    return [sum(1 << b for b in group if b not in out) for group, t in plan for out in combinations(group, t)]


def _close_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links inside the buckets of rows sorted by bucket; a bucket that goes on in the next batch waits for it."""

    def compare(bucket: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        folder, at, step = LinkFolder(len(bucket)), np.arange(len(bucket)), 1
        while len(at := at[at + step < len(bucket)]) and len(at := at[bucket[at] == bucket[at + step]]):
            near = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= max_bits]
            folder.add(near, near + step)
            step += 1
        a, b = folder.links()
        return pa.record_batch([prints[a], prints[b]], names=["a", "b"])

    bucket, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        bucket, prints = np.concatenate([bucket, new[0]]), np.concatenate([prints, new[1]])
        done = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
        if done:
            yield compare(bucket[:done], prints[:done])
            bucket, prints = bucket[done:], prints[done:]
    if len(bucket):
        yield compare(bucket, prints)


def _midpoint_links(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that share a value within half the distance of both.

    Two fingerprints differ in at most max_bits exactly if such a midpoint exists, and only few fingerprints lie
    around any one midpoint, so work grows with the number of fingerprints and not with its square. With an odd
    distance one side reaches one bit further.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = [sum(1 << b for b in bits) for k in range(far + 1) for bits in combinations(range(BITS), k)]
    reach = np.array(flips, np.uint64).view(np.int64)
    inner = sum(comb(BITS, k) for k in range(near + 1))

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).to_numpy(zero_copy_only=False)
            for i in range(0, len(x), 64):
                some = x[i : i + 64]
                yield pa.record_batch([(some[:, None] ^ reach).ravel(), np.repeat(some, len(reach)), np.tile(np.arange(len(reach)) < inner, len(some))],
                                      names=["mid", "fingerprint", "inner"])

    met = crowded.select("fingerprint").distinct().mapInArrow(around, "mid bigint, fingerprint bigint, inner boolean")
    groups = met.groupBy("mid").agg(F.min(F.when(F.col("inner"), F.col("fingerprint"))).alias("a"), F.collect_list("fingerprint").alias("all"))
    return groups.where("a is not null and size(all) > 1").select("a", F.explode("all").alias("b")).where("a <> b").distinct()


def close_links(prints: DataFrame, max_bits: int = 4, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to join all that are within `max_bits` of each other."""
    n, both = bit_statistics(prints)
    masks = np.array(_bucket_masks(allocate(n, both, max_bits)), np.uint64).view(np.int64)
    salts = mixed(np.arange(1, len(masks) + 1, dtype=np.uint64))

    def bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).to_numpy(zero_copy_only=False)
            for mask, salt in zip(masks, salts):
                yield pa.record_batch([mixed((x & mask).view(np.uint64) ^ salt).view(np.int64), x], names=["bucket", "fingerprint"])

    entries = prints.select("fingerprint").mapInArrow(bucketed, "bucket bigint, fingerprint bigint")
    crowded = saved(entries.groupBy("bucket").count().where(F.col("count") > max_bucket).select("bucket"))
    few = entries.join(crowded, "bucket", "left_anti").repartition("bucket").sortWithinPartitions("bucket", "fingerprint")
    links = few.mapInArrow(lambda batches: _close_links(batches, max_bits), "a bigint, b bigint")
    if crowded.isEmpty():
        return links
    return links.unionByName(_midpoint_links(entries.join(crowded, "bucket", "left_semi"), max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text", max_bucket: int = MAX_BUCKET) -> DataFrame:
    """(id_col, fingerprint BIGINT, component_id) for every row of docs, repeated rows included.

    component_id is the smallest id that a document reaches over links of at most `max_bits` differing bits.
    Documents with the same fingerprint are one node of the search, so copies cost nothing beyond their count.
    A row without an id is compared like any other; a group in which no row has an id has a null component_id.
    """
    hashed = saved(fingerprints(docs, shingle_words, id_col, text_col))
    prints = saved(hashed.groupBy("fingerprint").agg(F.min(id_col).alias("least")))
    joined = connected_components(close_links(prints, max_bits, max_bucket)).withColumnsRenamed({"id": "fingerprint"})
    grouped = prints.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "component").select("fingerprint", "component_id")
    return hashed.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
