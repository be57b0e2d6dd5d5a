"""Benchmark decontamination: find the words of benchmark items inside documents.

A window is a run of consecutive item words (ten by default); an item with
fewer words is one window of its own length.  Windows are searched with the
Wu-Manber method over words: a shift table indexed by a two-word block says how
far the search may jump, windows are picked by the hash of their words, and a
direct comparison of all words confirms an occurrence.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import MIX_A, Shared, Words, map_text, mix, pack, unpack, windows

LANE = 256
#: Items are searched in blocks of this many, so that the tables of a pass stay within some 100 MB at most for common items.
ITEMS_A_PASS = 20_000


class WindowTable:
    """Windows of one length with their shift table."""

    def __init__(self, found: list[tuple[np.ndarray, int]]):
        words = np.stack([w for w, _ in found])
        self.size = words.shape[1]
        whole = np.array([windows(w, self.size)[0] for w in words], np.uint64)
        self.hashes, first, which = np.unique(whole, return_index=True, return_inverse=True)
        self.words = words[first]
        order = np.argsort(which, kind="stable")
        self.items = np.array([i for _, i in found], np.int64)[order]
        self.edges = np.searchsorted(which[order], np.arange(len(first) + 1))
        self.block = min(2, self.size)
        self.bits = np.uint64(64 - min(22, max(12, int(np.log2(self.words.size + 1)) + 4)))
        self.shift = np.full(1 << int(64 - self.bits), self.size - self.block + 1, np.int64)
        for end in range(self.block - 1, self.size):
            np.minimum.at(self.shift, self.blocks(self.words.T, end), self.size - 1 - end)

    def blocks(self, words: np.ndarray, end: int | np.ndarray) -> np.ndarray:
        return (mix(words[end] + (words[end - 1] * MIX_A if self.block == 2 else 0)) >> self.bits).astype(np.int64)

    def search(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words and window numbers of all occurrences in a word stream."""
        at = np.arange(self.size - 1, len(hashes), LANE)
        stop = np.minimum(at + LANE, len(hashes))
        ends = []
        while len(at):
            jump = self.shift[self.blocks(hashes, at)]
            ends.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        starts = np.concatenate(ends) - self.size + 1 if ends else np.zeros(0, np.int64)
        whole = np.full(len(starts), self.size, np.uint64)
        for j in range(self.size):
            whole = whole * MIX_A + hashes[starts + j]
            whole ^= whole >> np.uint64(31)
        whole = mix(whole)
        window = np.minimum(np.searchsorted(self.hashes, whole), len(self.hashes) - 1)
        same = self.hashes[window] == whole
        for j in range(self.size):
            same &= self.words[window, j] == hashes[starts + j]
        return starts[same], window[same]


def window_tables(texts: list[str | None], size: int) -> list[WindowTable]:
    words = Words(pa.array(texts, pa.string()))
    hashes, by_size = words.hashes(), defaultdict(list)
    for item, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
        n = min(size, b - a)
        if n:
            by_size[n] += [(hashes[i : i + n], item) for i in range(a, b - n + 1)]
    return [WindowTable(found) for found in by_size.values()]


def item_blocks(benchmark: DataFrame, item: str, text: str, size: int) -> Iterator[tuple[list[str], list[str | None]]]:
    ids, texts, some = [], [], False
    for row in benchmark.select(F.col(item).cast("string"), F.col(text).cast("string")).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        if len(ids) == size:
            yield ids, texts
            ids, texts = [], []
            some = True
    if ids or not some:
        yield ids, texts


HITS = "hits of pass"  # work columns, named as no input column is


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item: str = "item_id", keep: list[str] | None = None) -> DataFrame:
    """Add to each document what it holds of ``benchmark``.

    New columns: ``n_words``, ``hit_spans`` (merged word ranges, end exclusive,
    inside any occurrence of a window) and ``hit_items`` (distinct item ids as
    text, sorted).  Documents and items that are null, empty or without words
    have no hits.  Items are searched in blocks, each in its own pass over the
    documents, so the tables a task holds are bounded; repeated items and items
    with equal text are all listed.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("n_words", "hit_spans", "hit_items")]
    passes, found = max(1, math.ceil(benchmark.count() / ITEMS_A_PASS)), docs
    for n, (ids, texts) in enumerate(item_blocks(benchmark, item, text, ITEMS_A_PASS)):
        tables = Shared(docs.sparkSession, (ids, window_tables(texts, window)))
        carried = kept if n == passes - 1 else dict.fromkeys([*kept, text])
        fields = f"n_words long, `{HITS} {n}` struct<spans: array<struct<start: long, end: long>>, items: array<string>>"
        found = map_text(found, _search(tables), fields, [*carried, *[f"{HITS} {i}" for i in range(n)]], text)
    return _merge(found, passes, kept)


def _search(tables):
    def run(column: pa.Array) -> list[pa.Array]:
        ids, by_size = tables.value
        words = Words(column)
        hashes, rows, counts = words.hashes(), words.rows(), words.counts()
        edge, pairs = np.zeros(len(hashes) + 1, np.int64), []
        for table in by_size:
            starts, window = table.search(hashes)
            inside = rows[starts] == rows[starts + table.size - 1]
            starts, window = starts[inside], window[inside]
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + table.size, -1)
            many = table.edges[window + 1] - table.edges[window]
            first = np.repeat(table.edges[window] - np.concatenate([[0], np.cumsum(many)[:-1]]), many)
            pairs.append(np.stack([np.repeat(rows[starts], many), table.items[first + np.arange(many.sum())]]))
        hit = np.cumsum(edge)[:-1] > 0
        here = np.concatenate([[False], hit, [False]])
        cut = np.zeros(len(hashes) + 1, bool)
        cut[words.bounds] = True
        starts = np.flatnonzero(here[1:] & (~here[:-1] | cut))
        ends = np.flatnonzero(here[:-1] & (~here[1:] | cut))
        row, spans = rows[starts], None
        base = words.bounds[row]
        lists = pa.array(np.searchsorted(row, np.arange(len(counts) + 1)), pa.int32())
        spans = pa.ListArray.from_arrays(lists, pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - base)], ["start", "end"]))
        pair = np.unique(np.concatenate(pairs, axis=1), axis=1) if pairs else np.zeros((2, 0), np.int64)
        lists = pa.array(np.searchsorted(pair[0], np.arange(len(counts) + 1)), pa.int32())
        items = pa.ListArray.from_arrays(lists, pa.array([ids[i] for i in pair[1]], pa.string()))
        return [pa.array(counts, pa.int64()), pa.StructArray.from_arrays([spans, items], ["spans", "items"])]

    return run


def _merge(found: DataFrame, blocks: int, kept: list[str]) -> DataFrame:
    """Join the hits of all passes: overlapping spans become one, items are listed once."""
    spans = F.array_sort(F.flatten(F.array(*[F.col(f"`{HITS} {i}`.spans") for i in range(blocks)])))
    if blocks > 1:
        start = F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)")
        spans = F.aggregate(
            spans,
            start,
            lambda a, x: F.when((F.size(a) > 0) & (F.element_at(a, -1)["end"] >= x["start"]), F.concat(F.slice(a, 1, F.size(a) - 1), F.array(F.struct(F.element_at(a, -1)["start"].alias("start"), F.greatest(F.element_at(a, -1)["end"], x["end"]).alias("end"))))).otherwise(F.concat(a, F.array(x))),
        )
    items = F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.array(*[F.col(f"`{HITS} {i}`.items") for i in range(blocks)])))))
    return found.select(*[F.col(f"`{c}`") for c in kept], "n_words", spans.alias("hit_spans"), items.alias("hit_items"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its words, how many lie inside benchmark windows, and a digest of the items found."""
    found = find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"), keep=["doc_id"])
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any benchmark window, with the columns they came with."""
    found = find_items(pack(docs), benchmark)
    return unpack(found.where(F.size("hit_spans") == 0), docs.columns)
