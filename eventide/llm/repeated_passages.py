"""Passages that repeat across a corpus, found from sparse suffix starts.

Only content-selected positions are compared: the smallest n-gram hash of every
window is a start, so equal passages have equal starts.  Around starts that occur
more than once, the words are split in every way into some before the start and
some after it.  Equal stretches are grouped by their hash, wherever their start
lies in them, and those that overlap are merged into passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import Words, long_windows, map_text, pack, sized, slices, windows

#: Words that the first comparison of two suffixes needs.
SEED = 8


def _sliding(values: np.ndarray, size: int, of: np.ufunc) -> np.ndarray:
    """``of`` over every ``size`` consecutive values, by doubling."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = of(values[:-step], values[step:])
        done += step
    return values


def suffix_starts(hashes: np.ndarray, rows: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Selected word positions, their seed hashes, and the lowest seed of the ``least`` words from each position on.

    Any ``least`` consecutive words of a row hold a start that depends on those
    words alone.  Where the row ends before, the lowest seed is 0.
    """
    seeds, width = windows(hashes, SEED), least - SEED + 1
    if len(seeds) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    lowest = _sliding(seeds, width, np.minimum)
    lowest[rows[: len(lowest)] != rows[least - 1 :]] = 0
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), width, np.maximum) == seeds)
    return at, seeds[at], lowest


def _starts(least: int):
    """Arrow function: each text's number of words, and its seeds with the number of starts that have them."""

    def run(column: pa.Array) -> list[pa.Array]:
        words = Words(column)
        rows = words.rows()
        at, seeds, _ = suffix_starts(words.hashes(), rows, least)
        order = np.lexsort((seeds, rows[at]))
        row, seeds = rows[at][order], seeds[order]
        first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (seeds[1:] != seeds[:-1])])[: len(row)])
        lists = pa.array(np.searchsorted(row[first], np.arange(len(column) + 1)), pa.int32())
        found = pa.StructArray.from_arrays([pa.array(seeds[first].view(np.int64)), pa.array(np.diff(np.append(first, len(row))).astype(np.int32))], ["seed", "n"])
        return [pa.array(words.counts()), pa.ListArray.from_arrays(lists, found)]

    return run


def _stretches(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Rows (id, owner, seeds, text) to one row for each ``least`` words around a start with one of the seeds.

    ``again`` tells that the same words stand further up in the text.
    """
    for batch in batches:
        for a, b in slices(batch.column(3)):
            part = batch.slice(a, b - a)
            words = Words(part.column(3))
            hashes, rows = words.hashes(), words.rows()
            _, _, lowest = suffix_starts(hashes, rows, least)
            at = np.flatnonzero((lowest != 0) & np.isin(lowest, part.column(2).flatten().to_numpy().view(np.uint64)))
            stretch, row = long_windows(hashes, least)[at], rows[at]
            order = np.lexsort((at, stretch, row))
            again = np.zeros(len(at), bool)
            again[order[1:]] = (stretch[order[1:]] == stretch[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
            ids, owners = (part.column(i).take(pa.array(row)) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(stretch.view(np.int64)), ids, owners, pa.array((at - words.bounds[row]).astype(np.int32)), pa.array(again)], names=["stretch", "id", "owner", "at", "again"])


def _merge(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Rows (id, hits) to rows (id, passages): stretches that overlap or touch are one passage."""
    for batch in batches:
        lists = batch.column(1)
        row, hits = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy())), lists.flatten()
        at, source = hits.field("at").to_numpy().astype(np.int64), hits.field("source").to_numpy()
        order = np.lexsort((at, row))
        row, at, source = row[order], at[order], source[order]
        new = np.concatenate([[True], (row[1:] != row[:-1]) | (np.diff(at) > least)])[: len(row)]
        first, span = np.flatnonzero(new), np.cumsum(new) - 1
        order = np.lexsort((source, span))
        span, source = span[order], source[order]
        once = np.concatenate([[True], (span[1:] != span[:-1]) | (source[1:] != source[:-1])])[: len(span)]
        sources = pa.ListArray.from_arrays(pa.array(np.searchsorted(span[once], np.arange(len(first) + 1)), pa.int32()), pa.array(source[once]))
        ends = at[np.append(first[1:], len(at)) - 1] + least
        spans = pa.StructArray.from_arrays([pa.array(at[first]), pa.array(ends), sources], ["start", "end", "sources"])
        passages = pa.ListArray.from_arrays(pa.array(np.searchsorted(row[first], np.arange(len(batch) + 1)), pa.int32()), spans)
        yield pa.RecordBatch.from_arrays([batch.column(0), passages], names=["id", "passages"])


def repeated_passages(docs: DataFrame, least: int = 50, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(doc_id, text_key, passages, n_words) of the documents that repeat ``least`` or more consecutive words.

    ``passages`` are merged word ranges (end exclusive) that also stand in a
    document with a smaller id or further up in the same one; ``sources`` are the
    ids of the documents that had their words first.  So the first occurrence of
    a passage is never listed.  A copy of a whole text is one passage.  Null and
    short texts repeat nothing.  ``text_key`` is the text's hash.  Ids must be
    integers; rows without one are left out.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.xxhash64(text).alias("key"), F.col(text).alias("text")).where("doc_id is not null and text is not null")
    starts = map_text(rows, _starts(least), "n_words long, seeds array<struct<seed: long, n: int>>", ["doc_id", "key"])
    owned = starts.where(F.col("n_words") >= least).groupBy("key").agg(F.min("doc_id").alias("owner"), F.first("n_words").alias("n_words"), F.first("seeds").alias("seeds")).checkpoint()
    places = owned.select("owner", "key", F.explode("seeds").alias("s")).select("owner", "key", "s.seed", "s.n")
    common = places.groupBy("seed").agg(F.sum("n").alias("n")).where("n > 1").select("seed")
    wanted = places.join(common, "seed").groupBy("owner", "key").agg(F.collect_list("seed").alias("seeds"))
    # Ids follow the order of the corpus, so the smallest one of equal stretches had them first.
    wanted = wanted.orderBy("owner", "key").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    texts = rows.join(sized(wanted.withColumnRenamed("owner", "doc_id"), 100_000), ["doc_id", "key"]).select("id", "doc_id", "seeds", "text")
    stretches = texts.mapInArrow(lambda b: _stretches(b, least), "stretch long, id long, owner long, at int, again boolean")
    first = stretches.groupBy("stretch").agg(F.min("id").alias("first"), F.min("owner").alias("source"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    # Read from a checkpoint, the first ones are dealt out anew, so a stretch that many documents have can be split over tasks.
    hits = stretches.drop("owner").join(first, "stretch").where("again or id > first")
    merged = hits.groupBy("id").agg(F.collect_list(F.struct("at", "source")).alias("hits"))
    merged = merged.mapInArrow(lambda b: _merge(b, least), "id long, passages array<struct<start: long, end: long, sources: array<long>>>").checkpoint()
    merged = merged.join(wanted.select("id", "key"), "id").drop("id")
    # Copies of a text repeat all of it.
    each = rows.select("doc_id", "key").distinct().join(owned.select("key", "owner", "n_words"), "key").join(merged, "key", "left")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end"), F.array("owner").alias("sources")))
    passages = F.when(F.col("doc_id") > F.col("owner"), whole).otherwise(F.col("passages"))
    return each.select("doc_id", F.col("key").alias("text_key"), "n_words", passages.alias("passages")).where("passages is not null")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every repeated passage of 50 words or more: where it stands and which documents had it before."""
    found = repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.explode("passages").alias("p")).select("doc_id", F.col("p.start").alias("first_word"), (F.col("p.end") - F.col("p.start")).alias("n_words"), F.col("p.sources").alias("source_ids"))


def without_repeats(docs: DataFrame, least: int = 50) -> DataFrame:
    """Documents without the passages that an earlier one has; those that had nothing else go.

    The columns stay; ``n_chars``, where there is one, follows the text.
    """
    found = repeated_passages(docs, least).select(F.col("doc_id").alias("of doc"), F.col("text_key").alias("of text"), "passages").distinct().checkpoint()
    packed = pack(docs).select("row", "text", F.col("row.doc_id").cast("long").alias("doc"), F.xxhash64("text").alias("key"))
    joined = packed.join(sized(found, 100_000), (F.col("doc") == F.col("of doc")) & (F.col("key") == F.col("of text")), "left")
    whole = joined.where("passages is null").select("row", "text")
    spans = F.transform("passages", lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end")))
    cut = joined.where("passages is not null").select("row", "text", spans.alias("spans")).mapInArrow(_cut, packed.select("row", "text").schema)
    kept = whole.union(cut)
    return kept.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take word ranges out of the texts; what stands between two words goes with the first."""
    for batch in batches:
        words, texts, kept = Words(batch.column(1)), [], []
        data = words.data.tobytes()
        for i, spans in enumerate(batch.column(2).to_pylist()):
            at, parts, last = int(words.offsets[i]), [], int(words.offsets[i + 1])
            base, n = int(words.bounds[i]), int(words.bounds[i + 1] - words.bounds[i])
            for s in spans:
                parts.append(data[at : int(words.starts[base + s["start"]])])
                at = int(words.starts[base + s["end"]]) if s["end"] < n else last
            text = b"".join([*parts, data[at:last]])
            if sum(s["end"] - s["start"] for s in spans) < n:
                texts.append(text.decode())
                kept.append(i)
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(kept, pa.int64())), pa.array(texts, pa.string())], names=["row", "text"])
