"""Near-duplicate vectors by an exact metric range join.

The vectors are packed into blocks, which are stored once.  Every pair of blocks
is compared where it is read, so disk use grows with the vectors and not with
the pairs.  Pivots partition the unit vectors into cells: by the triangle
inequality, two cells whose vectors all lie far from the border between them
hold no partners and are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.graph import connected

#: Vectors that a block should hold, and the most blocks; beyond them, blocks grow.
BLOCK, MOST_BLOCKS = 20_000, 128
MOST_PIVOTS = 100
#: Cosines that are held in memory at a time.
AT_ONCE = 4_000_000


def _usable(ids: pa.Array, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, vectors) of each length, without those that have no direction."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths[lengths > 0]):
        at = pa.array(np.flatnonzero(lengths == size))
        x = column.take(at).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        good = np.isfinite(x).all(1) & (x != 0).any(1)
        if good.any():
            yield ids.take(at).to_numpy(zero_copy_only=False)[good], x[good]


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(float)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, vector) rows to one block for each length of vectors."""
    held: dict[int, list] = {}
    for batch in batches:
        for ids, x in _usable(batch.column(0), batch.column(1)):
            held.setdefault(x.shape[1], []).append((ids, x))
    for size, parts in held.items():
        ids, x = (np.concatenate(p) for p in zip(*parts))
        yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([ids.tobytes()]), pa.array([x.tobytes()])], names=["size", "ids", "vectors"])


class _Cells:
    """A block's unit vectors in the order of their nearest pivots."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, pivots: np.ndarray):
        far = (pivots**2).sum(1) - 2 * x @ pivots.T
        home = far.argmin(1)
        order = home.argsort(kind="stable")
        self.ids, self.unit, self.home = ids[order], x[order], home[order]
        self.short = self.unit.astype(np.float32)
        self.cells, self.first = np.unique(self.home, return_index=True)
        far -= far.min(1, keepdims=True)
        # For each cell and each other pivot, how much nearer its own pivot is to every vector of the cell.
        self.lead = np.full((len(pivots), len(pivots)), np.inf)
        self.lead[self.cells] = np.minimum.reduceat(far[order], self.first)


def _partners(left: _Cells, right: _Cells, pivots: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs with at least this cosine; within one block, each pair once."""
    squares = (pivots**2).sum(1)
    apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * pivots @ pivots.T, 1e-12))
    # Partners in two cells are on both sides of the border, each at least its lead over twice the pivots' distance away.
    reach = (left.lead + right.lead.T) / (2 * apart) <= np.sqrt(max(0, 2 - 2 * cosine)) + 1e-9
    slack = (left.unit.shape[1] + 8) * 2.0**-23
    for cell, start, end in zip(left.cells, left.first, np.append(left.first[1:], len(left.ids))):
        at = np.flatnonzero(reach[cell][right.home])
        if left is right:
            at = at[at >= start]
        if not len(at):
            continue
        unit, short = (right.unit, right.short) if len(at) == len(right.ids) else (right.unit[at], right.short[at])
        step = max(1, AT_ONCE // len(at))
        for low in range(start, end, step):
            rows = slice(low, min(end, low + step))
            # Single precision finds the candidates, double precision decides.
            near = np.flatnonzero(left.short[rows] @ short.T >= cosine - slack)
            if len(near) > (rows.stop - low) * len(at) // 64:
                near = np.flatnonzero(left.unit[rows] @ unit.T >= cosine)
                a, b = low + near // len(at), near % len(at)
            else:
                a, b = low + near // len(at), near % len(at)
                sure = np.einsum("ij,ij->i", left.unit[a], unit[b]) >= cosine
                a, b = a[sure], b[sure]
            b = at[b]
            if left is right:
                a, b = a[a < b], b[a < b]
            if len(a):
                yield a, b


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The groups' labels once the pairs are linked as well; a label is the first place of its group."""
    while (label[a] != label[b]).any():
        x, y = label[a], label[b]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
    return label


def _join(cosine: float, pivots: np.ndarray, kind: str):
    """Arrow function: pairs of blocks to the partners of each vector in the pair, and links that connect the same."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size, same, *stored = (column[row] for column in batch.columns)
                size, same = size.as_py(), same.as_py()
                centres = pivots if pivots.shape[1] == size else np.zeros((1, size))
                ids, x, other_ids, y = (np.frombuffer(s.as_buffer(), t) for s, t in zip(stored, ("i8", kind) * 2))
                left = _Cells(ids, _unit(x.reshape(-1, size)), centres)
                right = left if same else _Cells(other_ids, _unit(y.reshape(-1, size)), centres)
                known, shift = (left.ids, 0) if same else (np.concatenate([left.ids, right.ids]), len(left.ids))
                label, count = np.arange(len(known)), np.zeros(len(known), np.int64)
                for a, b in _partners(left, right, centres, cosine):
                    count += np.bincount(a, minlength=len(known)) + np.bincount(b + shift, minlength=len(known))
                    label = _merge(label, a, b + shift)
                linked = np.flatnonzero(count)
                yield pa.RecordBatch.from_arrays([pa.array(known[linked]), pa.array(count[linked]), pa.array(known[label[linked]])], names=["id", "n", "other"])

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.9, key: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(id, n_links, component_id) of every vector: partners with at least this cosine, and its connected group.

    Cosines are taken in double precision.  Vectors that are null, empty, zero
    or hold null or non-finite components have no partner, nor have vectors of
    different lengths.  Ids are integers; rows with equal ids count as one
    vector, the first by value.  ``component_id`` is the smallest id in the group.
    """
    single = vectors.schema[embedding].dataType.simpleString() == "array<float>"
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(embedding).cast("array<float>" if single else "array<double>").alias("v")).where("id is not null")
    total = rows.count()
    chosen = rows.where("v is not null").orderBy(F.xxhash64("id"), "id").limit(int(np.clip(total // BLOCK, 1, MOST_PIVOTS))).toArrow().combine_chunks()
    found = [_unit(x) for batch in chosen.to_batches() for _, x in _usable(batch.column(0), batch.column(1))]
    pivots = max(found, key=len) if found else np.zeros((1, 1))
    # A few blocks at least, so that small inputs keep several tasks busy, too.
    wanted = int(np.clip(total // BLOCK, min(total // 2_000 + 1, 12), MOST_BLOCKS))
    one = rows.repartition(MOST_BLOCKS, "id").groupBy("id").agg(F.min("v").alias("v")).coalesce(wanted)
    blocks = one.mapInArrow(_pack, "size int, ids binary, vectors binary").withColumn("block", F.spark_partition_id()).checkpoint()
    others = blocks.select(*[F.col(c).alias(f"other_{c}") for c in blocks.columns])
    # Of the two orders of a pair of blocks one is compared, so that each block comes first in half of its pairs.
    turn = (F.col("block") < F.col("other_block")) == ((F.col("block") + F.col("other_block")) % 2 == 0)
    same = F.col("block") == F.col("other_block")
    pairs = blocks.join(others.hint("shuffle_replicate_nl"), (F.col("size") == F.col("other_size")) & (same | turn))
    pairs = pairs.select("size", same.alias("same"), "ids", "vectors", "other_ids", "other_vectors")
    found = pairs.mapInArrow(_join(cosine, pivots, "f4" if single else "f8"), "id long, n long, other long").coalesce(4 * wanted).checkpoint()
    groups = connected(found.where("id != other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    joined = rows.select("id").distinct().join(counts, "id", "left").join(groups, "id", "left")
    return joined.select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings; of each group, the vector with the smallest id is kept."""
    found = near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
