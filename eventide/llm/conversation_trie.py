"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A conversation is a path of hashes, one for each of its first turns, so two
conversations share an opening if their hashes at that depth are equal.  Tasks
insert their conversations batch by batch into a z-fast trie, which merges what
they share before the shuffle: compacted nodes are found by the hash at their
handle, the depth in their edge that is divisible by the highest power of two.
A search over those depths leads to the node where a conversation leaves the
trie.  A full trie is written out with its edges expanded to a row for each
turn, and the rows of all tasks are added up by hash.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import sized

#: Turns that a task's trie holds before it is written out, and rows of a written batch.
TRIE_TURNS, BATCH_ROWS = 200_000, 20_000
#: Nodes with more children are joined to them by a broadcast; ids whose text is hashed as one piece.
MANY_CHILDREN, PIECE_IDS = 10_000, 50_000
FAR = 1 << 62


def _handle(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that is divisible by the highest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class _Node:
    """An edge of turns ``low`` + 1 to ``high`` on ``path``, and what is known of the conversations that end below."""

    __slots__ = ("path", "sizes", "low", "high", "above", "convs", "first", "longest", "shared", "leaves", "saved")

    def __init__(self, path: list[bytes], sizes: list[int], low: int, high: int, above: _Node | None):
        self.path, self.sizes, self.low, self.high, self.above = path, sizes, low, high, above
        self.convs, self.first, self.longest, self.shared, self.leaves, self.saved = 0, FAR, 0, FAR, 0, 0

    def add(self, convs: int, first: int, longest: int, shared: int, leaves: int, saved: int = 0) -> None:
        self.convs += convs
        self.first, self.longest, self.shared = min(self.first, first), max(self.longest, longest), min(self.shared, shared)
        self.leaves += leaves
        self.saved += saved


class _Trie:
    """A z-fast trie: ``handles`` finds a node by the hash at its handle, ``tops`` by the one of its edge's first turn."""

    def __init__(self):
        self.root = _Node([b""], [], 0, 0, None)
        self.nodes, self.handles, self.tops, self.turns = [self.root], {}, {}, 0

    def _register(self, node: _Node) -> None:
        self.handles[node.path[_handle(node.low, node.high)]] = node
        self.tops[node.path[node.low + 1]] = node

    def _exit(self, path: list[bytes]) -> tuple[_Node, int]:
        """The last node on whose edge the path runs, and the depth at which it leaves it."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            at = _handle(low, high)
            found = self.handles.get(path[at])
            if found is None:
                high = at - 1
                continue
            node, low = found, found.high
            if low >= len(path) or path[low] != found.path[low]:
                break
        else:
            if node.high + 1 < len(path):
                node = self.tops.get(path[node.high + 1], node)
        depths = range(node.low + 1, min(node.high, len(path) - 1) + 1)
        return node, node.low + bisect_left(depths, True, key=lambda depth: path[depth] != node.path[depth])

    def insert(self, path: list[bytes], sizes: list[int], conv: int, shared: int, leaf: int) -> None:
        node, depth = self._exit(path)
        if depth < node.high:
            upper = _Node(node.path, node.sizes, node.low, depth, node.above)
            del self.handles[node.path[_handle(node.low, node.high)]]
            node.low, node.above = depth, upper
            self._register(upper)
            self._register(node)
            self.nodes.append(upper)
            node = upper
        if depth < len(path) - 1:
            node = _Node(path, sizes, depth, len(path) - 1, node)
            self._register(node)
            self.nodes.append(node)
            self.turns += node.high - depth
        node.add(1, conv, len(path) - 1, shared, leaf)

    def rows(self) -> Iterator[tuple]:
        """Every node of every edge, with its sums over all conversations below."""
        for node in sorted(self.nodes, key=lambda node: -node.high):
            for depth in range(node.high, node.low, -1):
                # One conversation had this turn first; for all others it is saved.
                node.saved += node.sizes[depth - 1] * (node.convs - (node.shared < depth))
                yield node.path[depth], node.path[depth - 1], depth, node.first, node.longest, node.convs, node.leaves, node.saved
            if node.above:
                node.above.add(node.convs, node.first, node.longest, node.shared, node.leaves, node.saved)
            elif node.convs:
                yield b"", None, 0, node.first, node.longest, node.convs, node.leaves, node.saved


_ROW = pa.schema([("node", pa.binary()), ("parent", pa.binary()), *[(c, pa.int64()) for c in ("depth", "conv_id", "longest", "n_convs", "n_leaves", "saved_bytes")]])
_ROW_DDL = "node binary, parent binary, depth long, conv_id long, longest long, n_convs long, n_leaves long, saved_bytes long"


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (conv_id, path, sizes, shared, leaf) to the expanded nodes of this task's tries."""
    trie = _Trie()

    def written() -> Iterator[pa.RecordBatch]:
        rows, out = trie.rows(), []
        for row in rows:
            out.append(row)
            if len(out) == BATCH_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _ROW.types)], schema=_ROW)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _ROW.types)], schema=_ROW)

    for batch in batches:
        for conv, path, sizes, shared, leaf in zip(*(c.to_pylist() for c in batch.columns)):
            trie.insert(path, sizes, conv, shared, leaf)
            if trie.turns >= TRIE_TURNS:
                yield from written()
                trie = _Trie()
    yield from written()


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the hashes of a conversation's turns into hashes of all turns so far, from the empty one."""
    for batch in batches:
        turns = batch.column(1).to_pylist()
        paths = [list(accumulate(t, lambda a, b: hashlib.sha256(a + b).digest()[:16], initial=b"")) for t in turns]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.list_(pa.binary())), batch.column(2)], names=["conv_id", "path", "sizes"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of all shared openings, and the node at which each conversation ends.

    ``turns`` has conv_id (an integer), turn, role and text; turns are in ascending
    order with null first, and rows with equal turns in a fixed order of their own.  Null
    roles and texts count as empty, and a repeated row is a turn of its own.
    ``conversations`` may name further ones, which have no turns.  Rows without a
    conv_id are left out, other columns play no part, and empty tables give no nodes.

    Nodes: ``node`` and ``parent`` (hashes; the root has no parent), ``depth`` in
    turns, ``conv_id`` and ``parent_conv_id`` (the smallest conversations that begin
    like that), ``n_convs`` of them, ``n_children``, ``n_leaves`` (nodes
    without children from here on) and ``saved_bytes``: text from here on that need
    not be processed again where conversations share it.  Ends: ``node`` and ``conv_id``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    named = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    turn = F.struct("turn", F.unhex(F.substring(F.sha2(named, 256), 1, 32)).alias("hash"), F.octet_length(text).cast("long").alias("size"))
    said = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(said.schema["said"].dataType).alias("said")))
    # Of a turn only the hash and the size are gathered.
    grouped = said.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    paths = grouped.select("conv_id", "said.hash", "said.size").mapInArrow(_paths, "conv_id long, path array<binary>, sizes array<long>").checkpoint()

    # Who had a turn first: that conversation owns the nodes from there to its end.
    seen = paths.select("*", F.lit(0).cast("long").alias("shared"), F.lit(0).cast("long").alias("leaf")).mapInArrow(_merge, _ROW_DDL)
    owners = seen.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("longest").alias("longest"), F.first("depth").alias("depth"))
    owned = owners.groupBy("conv_id").agg(F.count("*").alias("owned"), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    shared = (F.size("path") - 1 - F.coalesce("owned", F.lit(0))).cast("long")
    told = paths.join(owned, "conv_id", "left").select("conv_id", "path", "sizes", shared.alias("shared"), F.coalesce("leaf", F.lit(0)).cast("long").alias("leaf"))
    merged = told.mapInArrow(_merge, _ROW_DDL).groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved_bytes")]
    ).checkpoint()

    children = merged.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = merged.join(children, "node", "left").fillna(0, ["n_children"])
    above = merged.join(children, "node").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = sized(above.where(F.col("n_children") > MANY_CHILDREN).drop("n_children"))
    few = above.where(F.col("n_children") <= MANY_CHILDREN).drop("n_children")
    rest = nodes.where("parent is not null").join(many, "parent", "left_anti").join(few, "parent")
    root = nodes.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    nodes = root.unionByName(nodes.join(many, "parent")).unionByName(rest)
    return nodes, paths.select(F.element_at("path", -1).alias("node"), "conv_id")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, conv_id) to (node, first id, text of some ids)."""
    def piece(node: bytes, ids: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([ids[0]], pa.int64()), pa.array([",".join(map(str, ids))])], names=["node", "at", "ids"])

    at, ids = None, []
    for batch in batches:
        for node, conv in zip(*(c.to_pylist() for c in batch.columns)):
            if ids and (node != at or len(ids) == PIECE_IDS):
                yield piece(at, ids)
                ids = []
            at = node
            ids.append(conv)
    if ids:
        yield piece(at, ids)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted pieces to (node, SHA-256 of all its ids)."""
    at, digest = None, None
    for batch in batches:
        out = []
        for node, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if node == at:
                digest.update(b",")
            else:
                if digest:
                    out.append((at, digest.hexdigest()))
                at, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], pa.binary()), pa.array([r[1] for r in out], pa.string())], names=["node", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([at], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, sha256) of the comma-joined, ascending ids of the conversations that end at each node.

    The ids of a node with very many are joined by several tasks; the digest reads their texts in turn.
    """
    pieces = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_pieces, "node binary, at long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "at").mapInArrow(_digests, "node binary, sha256 string")


def conversation_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every opening that conversations have, with a digest of those that consist of nothing else."""
    nodes, ends = prefix_trie(turns, conversations)
    digest = F.coalesce("sha256", F.sha2(F.lit(""), 256))
    return nodes.join(end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"), digest.alias("ends_sha256")
    )
