"""Place documents in shards by a hierarchical weighted hash tree.

A document descends from the root over regions and racks to a shard.  At every
level each child draws a number from the hash of the document's key and the
child's name, scaled by the child's weight, and the smallest one wins.  A draw
depends on nothing else, so a changed weight moves documents only to or from
the subtree it belongs to.  Shards need no table of documents, and a document's
shard can be told from its key alone.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Documents that are numbered together; a shard with more is numbered in several parts.
PART_ROWS = 500_000
REGION_SHARDS, RACK_SHARDS = 8, 4

#: A level of the tree: the children of each node.
TREE = "map<string, array<struct<name: string, weight: double>>>"
Place = tuple[str, str, int, float]


def shard_places(shards: int, grown: int = 0) -> list[Place]:
    """(region, rack, shard, weight) of equal shards, four to a rack and eight to a region.

    ``grown`` more shards follow, each in a region of its own, so that each
    takes documents from all others and none of the others gains any.
    """
    old = [(f"region {i // REGION_SHARDS}", f"rack {i // RACK_SHARDS}", i, 1.0) for i in range(shards)]
    return old + [(f"new region {i}", f"new rack {i}", i, 1.0) for i in range(shards, shards + grown)]


def _levels(places: Iterable[Place]) -> list[dict[str, dict[str, float]]]:
    """For each level, the children of every node with their weights: the sum of the weights below."""
    levels: list[dict[str, dict[str, float]]] = [{}, {}, {}]
    for region, rack, shard, weight in places:
        if weight < 0:
            raise ValueError(f"shard {shard} has a negative weight")
        path = ["", region, f"{region}/{rack}", str(shard)]
        for level, (node, child) in enumerate(zip(path, path[1:])):
            children = levels[level].setdefault(node, {})
            children[child] = children.get(child, 0.0) + weight
    return [{n: {c: w for c, w in children.items() if w > 0} for n, children in level.items()} for level in levels]


def _draw(key: Column, children: Column) -> Column:
    """The child with the least exponential draw; its chance is its share of the children's weight."""
    def score(child: Column) -> Column:
        chance = (F.pmod(F.xxhash64(key, child["name"]), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return F.struct((-F.log(chance) / child["weight"]).alias("score"), child["name"].alias("name"))

    return F.array_min(F.transform(children, score))["name"]


def shard_of(key: Column, places: Iterable[Place]) -> Column:
    """The shard of a key as an integer; null where no shard has a weight.  A null key is a key like any other."""
    node = F.lit("")
    for level in _levels(places):
        tree = {name: [{"name": c, "weight": w} for c, w in children.items()] for name, children in level.items() if children}
        node = _draw(key, F.from_json(F.lit(json.dumps(tree)), TREE)[node])
    return node.cast("int")


def place_documents(docs: DataFrame, places: Iterable[Place], key: str = "doc_id", out: str = "shard") -> DataFrame:
    """Add the shard of every document, without a shuffle.

    Rows with equal keys, repeated rows too, go to the same shard; the text
    plays no part, however long, empty or null.  An input column named ``out``
    is replaced.
    """
    return docs.withColumn(out, shard_of(F.col(f"`{key}`"), places))


def number_slots(placed: DataFrame, shard: str = "shard", key: str = "doc_id", out: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Each shard is split into parts by the hash of the key.  Parts are numbered
    on their own, and a small table has the rows of the parts before.  Order in a
    shard follows the key's hash; rows with equal keys stand side by side.  An
    input column named ``out`` is replaced.
    """
    others = [c for c in placed.columns if c.lower() != out.lower()]
    rows = placed.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(f"`{shard}`").alias("shard"), F.xxhash64(F.col(f"`{key}`")).alias("hash"))
    parts = max(1, -(-placed.select(shard).count() // PART_ROWS))
    rows = rows.withColumn("part", F.pmod(F.shiftrightunsigned("hash", 20), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    starts = sizes.select(F.col("shard").alias("of shard"), F.col("part").alias("of part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    at = F.row_number().over(Window.partitionBy("shard", "part").orderBy("hash")) - 1
    numbered = rows.withColumn("at", at).join(starts, F.col("shard").eqNullSafe(F.col("of shard")) & (F.col("part") == F.col("of part")))
    return numbered.select(*[F.col(f"row.`{c}`") for c in others], (F.col("start") + F.col("at")).cast("long").alias(out))


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, and the shard it would have with one more.

    ``size`` is the text's length in UTF-8 bytes plus one, and ``text_crc32``
    its checksum, by which a reader can verify what it finds in a slot.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    slim = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).cast("long").alias("text_crc32"), F.lit("key").alias("law"))
    placed = number_slots(place_documents(slim, shard_places(shards)))
    return place_documents(placed, shard_places(shards, 1), out="grown_shard")
