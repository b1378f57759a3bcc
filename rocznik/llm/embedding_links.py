"""Near-duplicate embeddings: exact cosine links, found through binary codes of randomly rotated vectors.

A unit vector is rotated at random and replaced by its signs. The stored correction factor is the cosine between the
vector and its code. The product of a code with another rotated vector, divided by the factor, is an unbiased
estimate of their cosine; by the triangle inequality for angles the same two numbers also bound the cosine from
above. Only pairs whose bound reaches the threshold are computed again, in double precision, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rocznik.llm.components import LinkFolder, connected_components
from rocznik.llm.storage import saved

#: Vectors that stand together in one block; a block is compared with the vectors that may reach it.
BLOCK_ROWS = 4096
#: Most pivots that are sent to the workers.
MAX_PIVOTS = 256
_PAIRS_AT_ONCE = 1 << 17


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = flat.reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of very small or large values stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def binary_codes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of rotated unit vectors, scaled to length one, and their correction factors."""
    scale = rotated.shape[1] ** -0.5
    return np.where(rotated >= 0, scale, -scale).astype(np.float32), np.abs(rotated).sum(axis=1) * scale


def linked_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j) with cosine(x[i], y[j]) >= threshold, for rows of length one."""
    turn = rotation(x.shape[1])
    codes, factor = binary_codes(y @ turn)
    # A link's angle to the code is at most the code's own angle plus the threshold's.
    least = np.cos(np.minimum(np.pi, np.arccos(np.minimum(1, factor)) + np.arccos(threshold))) - 1e-5
    j, i = np.nonzero(codes @ (x @ turn).astype(np.float32).T >= least[:, None].astype(np.float32))
    for k in range(0, len(i), _PAIRS_AT_ONCE):
        a, b = i[k : k + _PAIRS_AT_ONCE], j[k : k + _PAIRS_AT_ONCE]
        close = np.einsum("ij,ij->i", x[a], y[b]) >= threshold
        yield a[close], b[close]


def _placed(vectors: DataFrame, pivots: np.ndarray, threshold: float) -> DataFrame:
    """Adds each vector's nearest pivot (cell) and the cells that can hold a vector linked with it."""
    reach = 2 * np.arccos(threshold) + 1e-6

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            cell, visits = np.zeros(len(sizes), np.int32), [[0]] * len(sizes)
            own = np.flatnonzero(sizes == pivots.shape[1]) if len(pivots) > 1 else []
            if len(own):
                angle = np.arccos(np.clip(_units(batch.column("vector").take(pa.array(own))) @ pivots.T, -1, 1))
                cell[own] = angle.argmin(axis=1)
                for row, near in zip(own, angle <= angle.min(axis=1, keepdims=True) + reach):
                    visits[row] = np.flatnonzero(near)
            yield pa.record_batch([*batch.columns, pa.array(cell), pa.array(visits, pa.list_(pa.int32()))],
                                  names=[*batch.schema.names, "cell", "visits"])

    fields = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(place, f"{fields}, cell int, visits array<int>")


def _block_links(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Compares the members of each block, which come first, with its visitors, one batch at a time."""
    block, nodes, members = None, None, None
    names = ["a", "b", "n"]
    for batch in batches:
        key = batch.column("block").to_numpy()
        home, node, copies = batch.column("home").to_numpy(zero_copy_only=False), batch.column("node").to_numpy(), batch.column("copies").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(key)) + 1), len(key)]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            if start == stop:
                continue
            x = _units(batch.column("vector").slice(start, stop - start))
            own, ids = home[start:stop], node[start:stop]
            if key[start] != block:
                block, nodes, members = key[start], ids[:0], x[:0]
            nodes, members = np.concatenate([nodes, ids[own]]), np.concatenate([members, x[own]])
            guests, guest_ids, weight = x[~own], ids[~own], copies[start:stop][~own]
            for k in range(0, len(guests) if len(nodes) else 0, 1024):
                some, some_ids = guests[k : k + 1024], guest_ids[k : k + 1024]
                folder, found = LinkFolder(len(nodes) + len(some)), np.zeros(len(nodes), np.int64)
                for i, j in linked_pairs(members, some, threshold):
                    other = nodes[i] != some_ids[j]
                    i, j = i[other], j[other]
                    found += np.bincount(i, weight[k + j], len(nodes)).astype(np.int64)
                    folder.add(i, j + len(nodes))
                a, b = folder.links()
                every, linked = np.concatenate([nodes, some_ids]), np.flatnonzero(found)
                yield pa.record_batch([every[a], every[b], np.zeros(len(a), np.int64)], names=names)
                yield pa.record_batch([nodes[linked], nodes[linked], found[linked]], names=names)


def embedding_links(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(id_col, n_links, component_id, kept) for every row of vectors.

    Rows are compared when their labels are equal and not null and their vectors have the same length. Vectors that are
    null, empty, all zero, or hold a null or non-finite component have no links and stand alone. Equal vectors are one
    node of the search and count as that many links. component_id is the smallest id that a row reaches; kept marks
    the row that has it. Repeated rows are rows of their own, linked with each other.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = (F.col("label").isNotNull() & F.col("vector").isNotNull()
              & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0))
    usable = F.coalesce(usable, F.lit(False))
    same = rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    same = saved(same.withColumns({"node": F.monotonically_increasing_id(), "size": F.size("vector")}))

    largest = same.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    wanted = min(MAX_PIVOTS, -(-largest // block_rows))
    picked = same.orderBy(F.xxhash64("vector"), "node").limit(wanted).select("vector").toArrow()["vector"].combine_chunks()
    width = len(picked[0]) if len(picked) else 1
    pivots = _units(picked.filter(pa.array([len(v) == width for v in picked]))) if len(picked) else np.zeros((0, 1))

    placed = saved(_placed(same, pivots, threshold))
    cells = placed.groupBy("label", "size", "cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    share = lambda part: F.xxhash64("label", "size", "cell", part)
    home = placed.join(cells, ["label", "size", "cell"]).select(
        share(F.pmod(F.xxhash64("node"), "blocks").cast("int")).alias("block"), F.lit(True).alias("home"), "node", "copies", "vector")
    guests = placed.drop("cell").withColumn("cell", F.explode("visits")).join(cells, ["label", "size", "cell"]).select(
        "label", "size", "cell", "node", "copies", "vector", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"))
    guests = guests.select(share(F.col("part")).alias("block"), F.lit(False).alias("home"), "node", "copies", "vector")
    met = home.unionByName(guests).repartition("block").sortWithinPartitions("block", F.desc("home"))
    found = saved(met.mapInArrow(lambda b: _block_links(b, threshold), "a bigint, b bigint, n bigint"))

    joined = connected_components(found.where("a <> b").select("a", "b")).withColumnsRenamed({"id": "node"})
    counted = found.where("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    named = same.join(joined, "node", "left").join(counted, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = rows.where(usable).join(named, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
