"""How far the sources of a language differ in their words, by hash-consed segment trees over the terms.

The terms that a language keeps are dealt out to blocks. In a block, every source's counts are the leaves of a segment tree over
the block's terms, and equal subtrees, of whatever source and wherever they stand, are one node. To compare two sources, both
trees are walked from their roots at the same time, level by level; equal pairs of nodes are walked once, with the number of
times that they occur. So each pair of counts is priced once for two sources, however many terms have it, and stretches of
terms that neither uses cost one step.

A chance is (count + 1) / (all counts + terms), in billionths, rounded down, plus one. The divergence of a chance p from a chance
q is (p - q)² / q, rounded down. All arithmetic is on whole numbers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rocznik.llm.storage import written
from rocznik.llm.text import ASCII_LOWER, find_words, prefix_hashes, range_hashes, text_chunks
from rocznik.operators.joins import lookup_join

_BYTE = np.arange(256)
#: Bytes that end a term, once A-Z are lower-case: all ASCII but letters.
NO_TERM = (_BYTE < 128) & ~np.isin(_BYTE, range(97, 123))
#: Counts (terms times sources) that one block holds, and pairs of nodes that a step of a walk may hold.
BLOCK_COUNTS = 1 << 17
WALK_PAIRS = 1 << 20


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): how often each term occurs in each group, and in how many of its documents."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    groups = docs.select(text("lang").alias("lang"), text("source").alias("source"), text("text").alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_chunks(batches):
            data = ASCII_LOWER[data]
            words = find_words(data, at, NO_TERM)
            hashes = range_hashes(prefix_hashes(data), words.start, words.end)
            names = pa.StructArray.from_arrays([rows.column("lang").cast(pa.string()), rows.column("source").cast(pa.string())], names=["lang", "source"])
            keys, group = np.unique([f"{r['lang']}\0{r['source']}" for r in names.to_pylist()], return_inverse=True)
            first_row = np.unique(group, return_index=True)[1]
            text = np.repeat(np.arange(rows.num_rows), np.diff(words.first))
            _, example, term = np.unique(hashes, return_index=True, return_inverse=True)
            in_text, times = np.unique(text * max(1, len(example)) + term, return_counts=True)  # once for each text and term
            text, term = np.divmod(in_text, max(1, len(example)))
            pair, row = np.unique(group[text] * max(1, len(example)) + term, return_inverse=True)
            group, term = np.divmod(pair, max(1, len(example)))
            begin, size = words.start[example[term]], (words.end - words.start)[example[term]]
            ends = np.cumsum(size)
            letters = data[np.repeat(begin - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
            terms = pa.StringArray.from_buffers(len(size), pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(letters.tobytes()))
            at = pa.array(first_row[group])
            yield pa.record_batch([rows.column("lang").take(at), rows.column("source").take(at), terms,
                                   pa.array(np.bincount(row, times, len(pair)).astype(np.int64)), pa.array(np.bincount(row, minlength=len(pair)).astype(np.int64))],
                                  names=["lang", "source", "term", "n", "docs"])

    rows = groups.mapInArrow(counted, "lang string, source string, term string, n bigint, docs bigint")
    return rows.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def chance(count: str, parts: str) -> Column:
    """As `chances`, on two columns."""
    value, rest = f"({count} + 1) div {parts}", f"({count} + 1) % {parts}"
    for _ in range(3):
        value, rest = f"({value}) * 1000 + ({rest}) * 1000 div {parts}", f"({rest}) * 1000 % {parts}"
    return F.expr(f"{value} + 1")


def chances(count: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 (count + 1) / parts), by long division in steps of 10^3, so that no number overflows."""
    whole, rest = np.divmod(count + 1, parts)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, parts)
        whole = whole * 1000 + digits
    return whole + 1


def _trees(counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Hash-consed segment trees of the rows of counts: root of each, children of every level's nodes from the top, leaf values."""
    leaves, node = np.unique(counts, return_inverse=True)
    node, levels = node.reshape(counts.shape), []
    while node.shape[1] > 1:
        size = node.max() + 1
        pairs, node = np.unique(node[:, ::2] * size + node[:, 1::2], return_inverse=True)
        node = node.reshape(len(counts), -1)
        levels.append(np.divmod(pairs, size))
    return node[:, 0], levels[::-1], leaves


def _walk(root: np.ndarray, levels: list, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Both trees of each pair (a[i], b[i]) at once: pair, leaf of a, leaf of b, and for how many terms they meet."""
    pair, x, y, times = np.arange(len(a)), root[a], root[b], np.ones(len(a), np.int64)
    for left, right in levels:
        x, y = np.append(left[x], right[x]), np.append(left[y], right[y])
        size = max(x.max(), y.max()) + 1
        key = (np.append(pair, pair) * size + x) * size + y
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
        times = np.add.reduceat(np.append(times, times)[order], first)
        key, y = np.divmod(key[order[first]], size)
        pair, x = np.divmod(key, size)
    return pair, x, y, times


def block_divergence(rows: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every two sources over the terms of one block, both ways.

    A row without a term names a source with all its counts, and the terms of the language; the others hold one count each.
    """
    sources = rows[rows["term"].isna()].sort_values("source")
    names, parts = sources["source"].to_numpy(), (sources["all_counts"] + sources["terms"]).to_numpy(np.int64)
    cells = rows[rows["term"].notna()]
    terms, column = np.unique(cells["term"].to_numpy(np.int64), return_inverse=True)
    counts = np.full((len(names), 1 << max(0, len(terms) - 1).bit_length()), -1)  # leaves without a term are -1
    counts[:, : len(terms)] = 0
    counts[np.searchsorted(names, cells["source"].to_numpy()), column] = cells["n"]
    root, levels, leaves = _trees(counts)
    one, other = np.triu_indices(len(names), 1)
    values = np.zeros((2, len(one)), np.int64)
    step = max(1, WALK_PAIRS // counts.shape[1])
    for i in range(0, len(one), step):
        a, b = one[i : i + step], other[i : i + step]
        pair, x, y, times = _walk(root, levels, a, b)
        used = leaves[x] >= 0
        pair, x, y, times = pair[used], leaves[x[used]], leaves[y[used]], times[used]
        p, q = chances(x, parts[a[pair]]), chances(y, parts[b[pair]])
        np.add.at(values[0], i + pair, (p - q) ** 2 // q * times)
        np.add.at(values[1], i + pair, (p - q) ** 2 // p * times)
    return pd.DataFrame({"source": names[np.append(one, other)], "item": names[np.append(other, one)], "value": values.ravel()})


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source's choice of terms differs from others of its language.

    In part `pair`, item is each other source of the language and value the divergence of the source from it, over all terms that
    the language keeps: those in at least min_docs of its documents. In part `term`, item is a term that the source prefers, value
    its part in the divergence from the language as a whole, and the first top_terms are given. Ranks go by value, then item.

    A null text, lang or source is an empty one. A source without terms has no counts, and is compared like any other; where a
    language keeps no term, all divergences are 0. An empty table gives no rows. Other columns are not read.
    """
    spark, text = docs.sparkSession, lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    counts = written(spark, term_counts(docs), "term_counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs")
    kept = written(spark, counts.drop("docs").join(kept, ["lang", "term"]), "kept_terms")
    by_lang = kept.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_counts"), F.count("*").alias("terms"))
    sources = docs.select(text("lang"), text("source")).distinct()
    sizes = sources.groupBy("lang").agg(F.count("*").alias("sources")).join(by_lang, "lang", "left")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("sources") / BLOCK_COUNTS)).cast("int")
    sources = sources.join(kept.groupBy("lang", "source").agg(F.sum("n").alias("all_counts")), ["lang", "source"], "left").join(
        sizes.withColumn("blocks", blocks).drop("sources"), "lang").fillna(0, ["all_counts", "lang_counts", "terms"])
    sources = written(spark, sources, "sources")

    rows = lookup_join(kept, sources, ["lang", "source"], "inner")
    hashed = F.xxhash64("term")
    cells = rows.select("lang", "source", hashed.alias("term"), "n", "all_counts", "terms", F.pmod(hashed, F.col("blocks")).cast("int").alias("block"))
    heads = sources.select("lang", "source", F.lit(None).cast("long").alias("term"), F.lit(0).cast("long").alias("n"), "all_counts", "terms",
                           F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    def compared(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return block_divergence(block).assign(lang=key[0])

    pairs = cells.unionByName(heads).groupBy("lang", "block").applyInPandas(compared, "lang string, source string, item string, value bigint")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    terms = rows.withColumns({"p": chance("n", "(all_counts + terms)"), "q": chance("lang_n", "(lang_counts + terms)")}).where("n > 0 AND p > q")
    terms = terms.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    parts = [pairs.withColumn("rank", ranked).withColumn("part", F.lit("pair")),
             terms.withColumn("rank", ranked).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))]
    return parts[0].unionByName(parts[1]).select("lang", "source", "part", "item", "value", "rank")
