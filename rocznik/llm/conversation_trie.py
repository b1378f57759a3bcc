"""Prefix trie of conversations: what they share from their first turn on, and what a cache of shared prefixes would save.

Equal conversations are one sequence of turns, and sequences are sorted over the cluster. Inside a partition, neighbours are
joined by edges as deep as the number of turns that they share. Taken in descending depth, these edges merge components of a
union-find; every merge is a branching node of the trie, and a component's sequences are the node's members. The chains between
branching nodes are contracted until the forest is complete.

A node that reaches over the border of a partition appears in each partition that it touches. All figures of a node are sums over
its sequences, each with what it adds to the sequence before it, so the parts of such nodes add up to the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rocznik.llm.storage import saved, written
from rocznik.operators.joins import lookup_join

#: Bytes that stand for one turn in a sorted sequence.
_TURN = 16


def turn_lists(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows of conv_id, turn, role and text: turns in order, null first; null roles and texts are empty."""
    turn = F.struct("turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    lists = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return lists.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _sequences(conversations: DataFrame) -> DataFrame:
    """One row for each different sequence of turns: key, bytes of each text, conversations, smallest id, digest of the ids."""
    text = lambda turn, name: F.coalesce(turn[name].cast("string"), F.lit(""))
    digest = lambda t: F.md5(F.concat(F.length(text(t, "role")).cast("string"), F.lit(":"), text(t, "role"), text(t, "text")))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    rows = conversations.select("conv_id", F.unhex(F.array_join(F.transform(turns, digest), "")).alias("key"),
                                F.transform(turns, lambda t: F.octet_length(text(t, "text")).cast("long")).alias("sizes"))
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    return rows.groupBy("key").agg(F.first("sizes").alias("sizes"), F.count("*").alias("n"), F.min("conv_id").cast("long").alias("conv_id"),
                                   F.sha2(F.array_join(ids, ","), 256).alias("ends"))


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two sequences have in common from the start."""
    size = min(len(a), len(b)) // _TURN
    differ = np.frombuffer(a, "V16", size) != np.frombuffer(b, "V16", size)
    return int(differ.argmax()) if differ.any() else size


def _borders(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition with rows, the turns that its first sequence shares with the one before it, and with its last one.

    Nothing stands before the very first sequence, which gives -1.
    """
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first, last = first if first is not None else batch.column("key")[0].as_py(), batch.column("key")[-1].as_py()
        if first is not None:
            yield pa.record_batch([[TaskContext.get().partitionId()], pa.array([first], pa.binary()), pa.array([last], pa.binary()), [shared_turns(first, last)]],
                                  names=["part", "first", "last", "span"])

    rows = saved(ordered.select("key").mapInArrow(ends, "part bigint, first binary, last binary, span bigint"))
    spans = {r.part: r.span for r in rows.select("part", "span").orderBy("part").collect()}
    before = dict(zip(list(spans)[1:], spans))
    if not before:
        return {part: (-1, span) for part, span in spans.items()}
    follows = F.create_map(*[F.lit(x).cast("long") for pair in before.items() for x in pair])
    pairs = rows.select("part", "first", follows[F.col("part")].alias("before")).join(rows.select(F.col("part").alias("before"), "last"), "before")
    turn = lambda c, i: F.substring(c, i * _TURN + 1, _TURN)
    common = F.aggregate(F.sequence(F.lit(0), F.least(F.length("first"), F.length("last")).cast("int")), F.lit(0),
                         lambda n, i: F.when((n == i) & (F.length(turn("first", i)) > 0) & (turn("first", i) == turn("last", i)), n + 1).otherwise(n))
    shared = {r.part: r.common for r in pairs.select("part", common.alias("common")).collect()}
    return {part: (shared.get(part, -1), span) for part, span in spans.items()}


def branches(lengths: np.ndarray, shared: np.ndarray, ids: list[int]) -> np.ndarray:
    """Contracted trie of sorted sequences; shared[i] is the number of turns that sequence i + 1 shares with sequence i.

    Each column is a chain of nodes with the same members: first and last sequence, least depth, greatest depth, smallest id,
    children of its deepest node; then first and last sequence and smallest id of the node above, -1 for the root.
    """
    boss, first, last = (list(range(len(ids))) for _ in range(3))
    depth, least, children = lengths.tolist(), list(ids), [[] for _ in ids]
    chains = []

    def find(i: int) -> int:
        while boss[i] != i:
            boss[i] = i = boss[boss[i]]
        return i

    def close(i: int, above: int) -> None:
        """The node of component i has all its members; what follows is a node at depth `above`."""
        for child in children[i]:
            child[6:] = first[i], last[i], least[i]
        chains.append([first[i], last[i], above + 1, depth[i], least[i], len(children[i]), -1, -1, -1])
        children[i], depth[i] = [chains[-1]], above

    for edge in np.argsort(-shared, kind="stable").tolist():
        a, b, at = find(edge), find(edge + 1), int(shared[edge])
        for side in (a, b):
            if depth[side] > at:
                close(side, at)
        start, end, smallest = first[a], last[b], min(least[a], least[b])
        if len(children[a]) < len(children[b]):
            a, b = b, a
        boss[b] = a
        children[a] += children[b]
        children[b] = []
        first[a], last[a], least[a] = start, end, smallest
    close(find(0), -1)
    return np.array(chains, np.int64).T


def _forest(batches: Iterator[pa.RecordBatch], borders: dict[int, tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """All nodes of one partition. Those that may go on in another partition are open, and named by the partition they begin in."""
    table = pa.Table.from_batches(batches)
    if not table.num_rows:
        return
    part = TaskContext.get().partitionId()
    parts = sorted(borders)
    at = parts.index(part)
    before, after = borders[part][0], borders[parts[at + 1]][0] if at + 1 < len(parts) else -1
    keys = table["key"].to_pylist()
    lengths = np.array([len(k) // _TURN for k in keys])
    shared = np.array([shared_turns(a, b) for a, b in zip(keys, keys[1:])], np.int64)
    n, ids, ends = (table[c].to_numpy() for c in ("n", "conv_id", "ends"))
    sizes = table["sizes"].combine_chunks().flatten().to_numpy()
    bytes_to = np.append(0, np.cumsum(sizes))  # of all texts in the partition
    begin = np.append(0, np.cumsum(lengths))
    upto = lambda i, turns: bytes_to[begin[i] + turns] - bytes_to[begin[i]]  # bytes of the first turns of sequence i
    total = lambda x: np.append(0, np.cumsum(x))
    known = np.append(max(before, 0), shared)
    every = np.arange(len(keys))
    convs, leaves = total(n), total(np.append(shared, after) < lengths)
    weighed, new = total(n * upto(every, lengths)), total(upto(every, lengths) - upto(every, known))

    first, last, low, high, least, children, up_first, up_last, up_least = branches(lengths, shared, ids.tolist())
    size = high - low + 1
    chain = np.repeat(np.arange(len(size)), size)
    depth = np.arange(len(chain)) - np.repeat(np.cumsum(size) - size, size) + low[chain]
    a, b = first[chain], last[chain]
    inside = depth > low[chain]  # the node above has the same members
    above = [np.where(inside, own[chain], up[chain]) for own, up in ((first, up_first), (last, up_last), (least, up_least))]

    origin = np.full(max(before, 0) + 1, part)  # where a node begins that the partition's first sequence shares with the one before
    at -= 1
    for d in range(before, -1, -1):
        while min(borders[parts[at]]) >= d:  # all of that partition, and the end of the one before
            at -= 1
        origin[d] = parts[at]
    goes_back = lambda start, d: (start == 0) & (d <= before)
    is_open = lambda start, end, d: goes_back(start, d) | ((end == len(keys) - 1) & (d <= after))
    home = lambda start, d: np.where(goes_back(start, d), origin[np.clip(d, 0, len(origin) - 1)], part)

    members = convs[b + 1] - convs[a]
    kids = np.where(depth == high[chain], children[chain], 1) - ((a == 0) & (before > depth))
    text_above = upto(a, np.maximum(depth - 1, 0))
    distinct = new[b + 1] - new[a + 1] + upto(a, lengths[a]) - upto(a, np.maximum(np.where(a == 0, before, 0), np.maximum(depth - 1, 0)))
    saved_bytes = weighed[b + 1] - weighed[a] - members * text_above - distinct
    open_above = is_open(above[0], above[1], depth - 1) & (depth > 0)
    columns = {
        "part": pa.array(home(a, depth)), "depth": pa.array(depth), "open": pa.array(is_open(a, b, depth)), "conv_id": pa.array(least[chain]),
        "n_convs": pa.array(members), "n_children": pa.array(kids), "n_leaves": pa.array(leaves[b + 1] - leaves[a]), "saved_tokens": pa.array(saved_bytes),
        "ends": pa.array(np.where(lengths[a] == depth, ends[a], None), pa.string()),
        "parent_part": pa.array(home(above[0], depth - 1), mask=~open_above), "parent_conv_id": pa.array(above[2], mask=open_above | (depth == 0)),
    }
    yield from pa.table(columns).to_batches(max_chunksize=10_000)


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row for each different sequence of first turns of conversations(conv_id, turns), turns being structs of role and text.

    conv_id is the smallest conversation that begins so, depth the number of turns, parent_conv_id the conv_id of the sequence with
    one turn less (null at depth 0), n_convs how many conversations begin so, n_children in how many ways they go on, and n_leaves
    how many sequences below, or the node itself, do not go on. saved_tokens is what storing each shared turn once would save here
    and below, in UTF-8 bytes of text. ends_sha256 is the digest of the ids, ascending and comma-joined, of conversations that end here.

    Null turns are none, null roles and texts are empty, and repeated rows are conversations of their own. No conversation gives no
    row. Other columns are not read. The ids of equal conversations are gathered in one place, because their digest needs them in order.
    """
    spark = conversations.sparkSession
    sequences = written(spark, _sequences(conversations), "turn_sequences")
    ordered = saved(sequences.repartitionByRange("key").sortWithinPartitions("key"))
    borders = _borders(ordered)
    fields = ("part bigint, depth bigint, open boolean, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
              "ends string, parent_part bigint, parent_conv_id bigint")
    nodes = written(spark, ordered.mapInArrow(lambda batches: _forest(batches, borders), fields), "trie_nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = written(spark, nodes.where("open").groupBy("part", "depth").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.max("ends").alias("ends"), F.max("parent_part").alias("parent_part"),
        F.max("parent_conv_id").alias("parent_conv_id")), "merged_nodes")
    nodes = nodes.where("not open").drop("open").unionByName(merged).withColumn("parent_depth", F.col("depth") - 1)
    parents = merged.select(F.col("part").alias("parent_part"), F.col("depth").alias("parent_depth"), F.col("conv_id").alias("_parent"))
    return lookup_join(nodes, parents, ["parent_part", "parent_depth"], "left").select(
        "conv_id", "depth", F.coalesce("_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
