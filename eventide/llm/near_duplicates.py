"""Exact near-duplicate groups by an n-gram Jaccard join with vertical partitioning.

The hash order of all n-grams is cut into fragments.  The overlap of two
documents is counted in each fragment on its own, and the counts are summed for
each pair.  Pairs come from the n-grams that lead each document's order; equal
documents count once, and pairs inside a group that is already known to be
connected are not looked at again, so large groups of copies stay cheap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import ALNUM, NON_SPACE, TOKEN_BITS, Words, map_text, mix, pack, shingle_sets, sized, unpack
from eventide.operators.graph import connected

FRAGMENTS = 4
#: Share of n-grams by which each leading part is longer than the shortest exact one; as many common ones need no search.
SPARE = 10
CENTRES = 1
#: 64-bit words of a sketch: each bit tells whether an odd number of a set's n-grams fall on it, so two sets differ in
#: at least as many n-grams as their sketches differ in bits.
SKETCH = 8


def _sets(keep: np.ndarray, size: int, percent: int, output: str):
    """Arrow function: each text's set key and size, and its leading n-grams or all n-grams by fragment."""

    def run(column: pa.Array) -> list[pa.Array]:
        tokens, edges = shingle_sets(Words(column, keep), size)
        n = np.diff(edges)
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens + np.uint64(seed)))]) for seed in (1, 2)]
        halves = np.stack([mix(s[edges[1:]] - s[edges[:-1]] + n.astype(np.uint64)) for s in sums], 1)
        key = pa.array([k if c else None for k, c in zip(map(bytes, halves), n, strict=True)], pa.binary())
        out = [key, pa.array(n, pa.int64())]
        if output == "leading":
            most = np.minimum(n, n - (n * percent + 99) // 100 + 1 + n // SPARE)
            starts = np.concatenate([[0], np.cumsum(most)])
            place = np.arange(starts[-1]) + np.repeat(edges[:-1] - starts[:-1], most)
            out.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(tokens[place].astype(np.int64))))
            bits = np.repeat(np.arange(len(n)), n) * (64 * SKETCH) + (tokens % np.uint64(64 * SKETCH)).astype(np.int64)
            odd = np.packbits((np.bincount(bits, minlength=len(n) * 64 * SKETCH) & 1).astype(np.uint8)).view(np.int64).reshape(-1, SKETCH)
            out.append(pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(odd[:, i])) for i in range(SKETCH)], [f"s{i}" for i in range(SKETCH)]))
        if output == "fragments":
            row = np.repeat(np.arange(len(n)), n)
            cell = row * FRAGMENTS + (tokens * np.uint64(FRAGMENTS) >> np.uint64(TOKEN_BITS)).astype(np.int64)
            cuts = np.searchsorted(cell, np.arange(len(n) * FRAGMENTS + 1))
            parts = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(tokens.astype(np.int64)))
            out.append(pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * FRAGMENTS, pa.int32()), parts))
        return out

    return run


def _overlaps(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs (a, b) with their common n-grams: each fragment is joined and counted on its own, and the counts are summed."""
    cut = parts.select("id", F.posexplode("parts").alias("fragment", "part"))
    pairs = pairs.withColumn("fragment", F.explode(F.array(*map(F.lit, range(FRAGMENTS)))))
    first, second = cut.toDF("a", "fragment", "x"), cut.toDF("b", "fragment", "y")
    counts = pairs.join(first, ["a", "fragment"]).join(second, ["b", "fragment"]).select("a", "b", F.size(F.array_intersect("x", "y")).alias("n"))
    return counts.groupBy("a", "b").agg(F.sum("n").alias("common"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, keep: np.ndarray = ALNUM, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(set_key, n_shingles, copies, doc, group) of every distinct n-gram set.

    ``copies`` documents have the set, ``doc`` is the smallest of their ids and
    ``group`` the smallest id in the connected group.

    Two documents are linked if their sets of ``words``-word n-grams have
    100 * common >= ``percent`` * all.  A text with fewer words has one n-gram,
    the whole; texts without words have no set and link with nothing.  Links
    are exact: no pair, group or n-gram is skipped for its size.
    """
    docs = docs.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    lead = map_text(docs, _sets(keep, words, percent, "leading"), "set_key binary, n long, leading array<long>, sketch struct<" + ", ".join(f"s{i}: long" for i in range(SKETCH)) + ">", ["doc_id"])
    sets = lead.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("leading").alias("leading"), F.first("sketch").alias("sketch")).checkpoint()
    sets = sets.withColumn("id", F.monotonically_increasing_id())

    # N-grams that lead at least two sets; each set may leave out as many of its most common ones as it has spare.
    postings = sets.select(F.explode("leading").alias("token"), "id")
    common = postings.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    shared = postings.join(common, "token").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("df", "token")), asc=False).alias("t")).join(sets.select("id", "n", "sketch"), "id")
    spare = F.floor(F.ceil(F.col("n") * percent / 100) / SPARE).cast("int")
    usual = F.aggregate("t", F.lit(0.0), lambda total, t: total + t["df"]) / F.col("n")
    left = F.slice("t", spare + 1, F.greatest(F.size("t") - spare, F.lit(0)))
    shared = shared.select("id", usual.alias("usual"), "n", "sketch", F.explode(left).alias("t")).select("id", "usual", "t.token", "n", "sketch").checkpoint()

    def close(a: str, b: str) -> Column:
        """Whether two sets can be similar enough, by their sizes and sketches."""
        n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
        apart = sum((F.bit_count(F.col(f"{a}.sketch.s{i}").bitwiseXOR(F.col(f"{b}.sketch.s{i}"))) for i in range(SKETCH)), F.lit(0))
        return (n * 100 >= m * percent) & (m * 100 >= n * percent) & (apart * (100 + percent) <= (n + m) * (100 - percent))

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar enough."""
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
        ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        wanted = ids.join(sets.select("id", "set_key", "doc"), "id").checkpoint()
        rows = docs.join(sized(wanted.select("doc").distinct()), F.col("doc_id").eqNullSafe(F.col("doc")), "left_semi")
        parts = map_text(rows, _sets(keep, words, percent, "fragments"), "set_key binary, n long, parts array<array<long>>", [])
        parts = parts.join(wanted.select("id", "set_key"), "set_key").dropDuplicates(["id"]).select("id", "parts").checkpoint()
        size = sets.select("id", "n")
        found = _overlaps(pairs, parts).join(size.select(F.col("id").alias("a"), F.col("n").alias("na")), "a").join(size.select(F.col("id").alias("b"), F.col("n").alias("nb")), "b")
        return found.where(F.col("common") * 100 >= (F.col("na") + F.col("nb") - F.col("common")) * percent).select("a", "b")

    # First each set is compared with a few centres of each n-gram's sets: the one with the most usual n-grams, which
    # copies have most in common with, and another.  That connects most of any large group.
    one = F.struct("id", "n", "sketch")
    seeds = [F.max_by(one, F.struct("usual", "id"))] + [F.min_by(one, F.xxhash64("id", F.lit(i))) for i in range(CENTRES)]
    centres = shared.groupBy("token").agg(F.array_distinct(F.array(*seeds)).alias("c")).select("token", F.explode("c").alias("c")).select("token", "c.*")
    met = shared.alias("x").join(centres.alias("y"), (F.col("x.token") == F.col("y.token")) & (F.col("x.id") != F.col("y.id")) & close("x", "y"))
    near = links(met.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))).checkpoint()
    group = connected(near).checkpoint()

    # Then all pairs that share an n-gram and are not connected yet; the largest group of an n-gram needs no pairs inside it.
    placed = shared.join(group, "id", "left").select("token", "id", "n", "sketch", F.coalesce("component", "id").alias("g"))
    many = placed.groupBy("token", "g").agg(F.count("*").alias("c")).groupBy("token").agg(F.max_by("g", "c").alias("largest"), F.count("*").alias("groups")).where("groups > 1").select("token", "largest")
    placed = placed.join(many, "token").checkpoint()
    others = placed.where("g != largest")
    met = placed.alias("x").join(others.alias("y"), (F.col("x.token") == F.col("y.token")) & (F.col("x.g") != F.col("y.g")) & close("x", "y"))
    rest = met.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    group = connected(near.union(links(rest)))

    joined = sets.join(group, "id", "left").select("set_key", "n", "copies", "doc", F.coalesce("component", "id").alias("component"))
    first = joined.groupBy("component").agg(F.min("doc").alias("group"))
    return joined.join(first, "component").select("set_key", F.col("n").alias("n_shingles"), "copies", "doc", "group")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, keep: np.ndarray = ALNUM, key: str = "doc_id", text: str = "text", columns: list[str] | None = None) -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to each document; see near_duplicate_groups.

    ``component_id`` is the smallest id in the document's group, its own id
    without any link.  Equal rows get equal results.
    """
    groups = near_duplicate_groups(docs, words, percent, keep, key, text)
    # A set that one document has alone needs no look-up.
    groups = groups.where((F.col("copies") > 1) | (F.col("doc") != F.col("group"))).select(F.col("set_key").alias("key of the set"), F.col("group").alias("group of the set")).checkpoint()
    keyed = map_text(docs, _sets(keep, words, percent, "key"), "`key of the set` binary, `size of the set` long", columns, text)
    kept = [c for c in keyed.columns if c not in ("key of the set", "size of the set") and c.lower() not in ("n_shingles", "component_id")]
    joined = keyed.select(*[F.col(f"`{c}`") for c in kept], "key of the set", "size of the set").join(sized(groups), "key of the set", "left")
    return joined.select(*[F.col(f"`{c}`") for c in kept], F.col("size of the set").alias("n_shingles"), F.coalesce("group of the set", F.col(f"`{key}`")).alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group (5-word n-grams, similarity 0.8), with the columns of ``docs``.

    The smallest id stays.  Texts without words all stay.  Rows with equal ids
    in one group are one document; rows without an id are told apart by text.
    """
    own = F.coalesce(F.col("row.doc_id").cast("long"), -F.abs(F.xxhash64("text") % (1 << 62)) - 1)
    found = near_duplicates(pack(docs).withColumn("doc", own), key="doc")
    kept = found.where((F.col("n_shingles") == 0) | (F.col("doc") == F.col("component_id")))
    again = docs.select(F.coalesce(F.col("doc_id").cast("long"), -F.abs(F.xxhash64("text") % (1 << 62)) - 1).alias("doc")).groupBy("doc").count().where("count > 1").select("doc").checkpoint()
    again = sized(again.withColumn("repeated", F.lit(True)))
    kept = kept.join(again, "doc", "left")
    repeated = kept.where("repeated and n_shingles > 0").dropDuplicates(["doc"])
    return unpack(kept.where("repeated is null or n_shingles = 0").union(repeated), docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word n-grams, similarity 0.9."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), 3, 90, NON_SPACE, columns=["doc_id"])
