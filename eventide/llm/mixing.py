"""Mix sources to target weights with exact quotas.

Each source is cut into blocks of documents.  A source whose target exceeds its
size repeats its blocks, and a prefix of its permuted blocks fills the rest of
the target.  A multivariate-hypergeometric splitting tree deals the exact
number of blocks of every source to the output shards: each node draws how many
blocks of each source go to its left half.  The shards then take disjoint runs
of each source's permuted blocks and are shuffled one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.words import pack, sized, unpack

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK_WORDS = 250_000
SHARD_WORDS = 16_000_000
#: Blocks that are drawn one by one at a node, and documents whose every selection is tried to meet a target.
MANY_BLOCKS, CHOICES = 1_000, 13


def word_count(text: Column) -> Column:
    """Runs of anything but blanks and the controls tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add each source's ``target``: its weight's share of all words, at most ``most`` times its own.

    What a source cannot take is shared among the others by weight.  With the
    sources in order of size per weight, the sources that reach their limit come
    first; the level that the others fill to is the highest one seen on the way.
    """
    order = Window.orderBy("full", "rank")
    level = (F.sum("source_size").over(Window.partitionBy()) - F.sum(most * F.col("source_size")).over(order) + most * F.col("source_size")) / (F.sum("weight").over(Window.partitionBy()) - F.sum("weight").over(order) + F.col("weight"))
    return (
        sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")))
        .withColumn("full", most * F.col("source_size") / F.col("weight")).withColumn("level", level)
        .withColumn("target", F.least(most * F.col("source_size").cast("double"), F.max("level").over(Window.partitionBy()) * F.col("weight")))
        .select("source", "rank", "source_size", "target")
    )


def _chance(*parts: Column) -> Column:
    """A number from 0 to 1 that depends on ``parts`` alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 40)) / float(1 << 40)


def split_blocks(quotas: DataFrame, levels: int) -> DataFrame:
    """Deal ``blocks`` of each source ``rank`` to 2**levels shards of equal size: (shard, rank, blocks)."""
    dealt = quotas.select(F.lit(0).cast("long").alias("shard"), F.col("rank").cast("long").alias("rank"), F.col("blocks").cast("long").alias("blocks"))
    for level in range(levels):
        node = dealt.groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("rank", "blocks"))).alias("sources"), F.sum("blocks").alias("total"))

        def source(state: Column, x: Column) -> Column:
            # Draw state.left blocks from state.total without replacement and count those of this source.
            def draw(s: Column, i: Column) -> Column:
                own = (_chance(F.lit(level), F.col("shard"), x["rank"], i) * (state["total"] - i + 1) < x["blocks"] - s).cast("long")
                return s + own

            # Of very many blocks, the count is drawn at once, from the normal distribution that it then follows.
            mean = state["left"] * (x["blocks"] / state["total"])
            spread = F.sqrt(mean * (1 - x["blocks"] / state["total"]) * (state["total"] - state["left"]) / F.greatest(state["total"] - 1, F.lit(1)))
            chance = [_chance(F.lit(level), F.col("shard"), x["rank"], F.lit(i)) for i in (-1, -2)]
            drawn = F.round(mean + spread * F.sqrt(-2 * F.log(1 - chance[0])) * F.cos(2 * math.pi * chance[1])).cast("long")
            at_once = F.greatest(state["left"] - (state["total"] - x["blocks"]), F.lit(0), F.least(drawn, state["left"], x["blocks"]))
            left = (
                F.when(state["left"] > MANY_BLOCKS, at_once)
                .when(state["left"] > 0, F.aggregate(F.sequence(F.lit(1).cast("long"), state["left"]), F.lit(0).cast("long"), draw))
                .otherwise(F.lit(0).cast("long"))
            )
            taken = F.struct(x["rank"].alias("rank"), x["blocks"].alias("blocks"), left.alias("left"))
            return F.struct((state["total"] - x["blocks"]).alias("total"), (state["left"] - left).alias("left"), F.concat(state["out"], F.array(taken)).alias("out"))

        start = F.struct(F.col("total").alias("total"), F.floor(F.col("total") / 2).alias("left"), F.expr("cast(array() as array<struct<rank: bigint, blocks: bigint, left: bigint>>)").alias("out"))
        halves = node.select("shard", F.explode(F.aggregate("sources", start, source)["out"]).alias("s"))
        dealt = halves.select(
            F.explode(F.array(F.struct((F.col("shard") * 2).alias("shard"), F.col("s.left").alias("blocks")), F.struct((F.col("shard") * 2 + 1).alias("shard"), (F.col("s.blocks") - F.col("s.left")).alias("blocks")))).alias("half"), F.col("s.rank").alias("rank"),
        ).select("half.shard", "rank", "half.blocks").where("blocks > 0")
    return dealt


def _best_fit(items: Column, need: Column) -> Column:
    """Hashes of those of a few items whose sizes add up closest to ``need``, found among all selections."""
    def with_item(made: Column, x: Column) -> Column:
        return F.concat(made, F.transform(made, lambda m: F.struct((m["sum"] + x["size"]).alias("sum"), (m["bits"] + x["bit"]).alias("bits"))))

    made = F.aggregate(items, F.array(F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).cast("long").alias("bits"))), with_item)
    bits = F.array_min(F.transform(made, lambda m: F.struct(F.abs(m["sum"] - need).alias("off"), m["bits"].alias("bits"))))["bits"]
    return F.transform(F.filter(items, lambda x: x["bit"].bitwiseAND(bits) != 0), lambda x: x["h"])


def plan_mix(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id", weights: tuple[int, ...] = WEIGHTS, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Add the column ``mix`` to every document: ``size``, ``source_size``, ``target`` and ``shards``.

    ``shards`` has the output shard of each copy that the mix takes, so its
    length is the number of copies, at most three.  A null source is a source
    of its own.  Texts that are null or empty have size 0.  Equal rows are
    treated alike; an empty table gives an empty plan.
    """
    here = docs.select(*[c for c in docs.columns if c.lower() != "mix"])
    order = F.xxhash64(F.col(key), F.col(text))
    slim = here.select(F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"), order.alias("h")).checkpoint()
    sources = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size"))).checkpoint()
    sources = sized(sources.withColumn("n_blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words))).withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0).cast("int")).withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))))
    block = F.pmod(F.col("h"), F.col("n_blocks")).alias("block")

    def with_source(df: DataFrame) -> DataFrame:
        return df.join(sources.withColumnRenamed("source", "of source"), F.col("source").eqNullSafe(F.col("of source"))).drop("of source")

    # Permuted blocks of each source, and how many words come before each.
    cut = with_source(slim).select("rank", "whole", "rest", block, "h", "size")
    blocks = cut.groupBy("rank", "block").agg(F.sum("size").alias("words"), F.first("whole").alias("whole"), F.first("rest").alias("rest"))
    permuted = Window.partitionBy("rank").orderBy(F.xxhash64("rank", "block"), "block")
    blocks = blocks.withColumn("before", F.sum("words").over(permuted) - F.col("words")).withColumn("copies", F.col("whole") + ((F.col("rest") > 0) & (F.col("before") < F.col("rest"))).cast("int")).checkpoint()
    # Of the last block that a source needs, documents go in by hash, large ones last, up to a few around the place
    # where the target is reached; of those, the ones go in that fit it best.
    def turn(need: Column, size: Column) -> Column:
        return F.struct((size * 8 > need).alias("large"), F.col("h").alias("h"))

    last = blocks.where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest"))).withColumn("need", F.col("rest") - F.col("before"))
    ends = cut.select("rank", "block", "h", "size").where("size > 0").join(sized(last.select("rank", "block", "need")), ["rank", "block"])
    ends = ends.groupBy("rank", "block", "h", "need").agg(F.first("size").alias("one"), F.sum("size").alias("size")).withColumn("turn", turn(F.col("need"), F.col("one")))
    so_far, whole = Window.partitionBy("rank").orderBy("turn"), Window.partitionBy("rank")
    ends = ends.withColumns({"at": F.row_number().over(so_far), "upto": F.sum("size").over(so_far)})
    middle = F.sum((F.col("upto") <= F.col("need")).cast("int")).over(whole) - CHOICES // 2
    ends = ends.withColumn("start", F.greatest(F.lit(0), F.least(middle, F.count("*").over(whole) - CHOICES)))
    open_ = (F.col("at") > F.col("start")) & (F.col("at") <= F.col("start") + CHOICES)
    choice = F.struct("size", "h", F.pow(F.lit(2), F.col("at") - F.col("start") - 1).cast("long").alias("bit"))
    surely = F.col("at") <= F.col("start")
    ends = ends.groupBy("rank", "block").agg(F.max(F.when(surely, F.col("turn"))).alias("last"), (F.first("need") - F.coalesce(F.sum(F.when(surely, F.col("size"))), F.lit(0))).alias("gap"), F.array_sort(F.collect_list(F.when(open_, choice))).alias("open"))
    ends = ends.select("rank", "block", "last", _best_fit(F.col("open"), F.col("gap")).alias("chosen"))
    # Deal the block copies to the shards.
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    dealt = split_blocks(blocks.groupBy("rank").agg(F.sum("copies").alias("blocks")), max(0, math.ceil(math.log2(max(1, total / shard_words)))))
    runs = dealt.withColumn("to", F.sum("blocks").over(Window.partitionBy("rank").orderBy("shard"))).where("blocks > 0")
    places = runs.select("rank", "shard", F.explode(F.sequence(F.col("to") - F.col("blocks") + 1, F.col("to"))).alias("place"))
    units = blocks.where("copies > 0").select("rank", "block", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    units = units.withColumn("place", F.row_number().over(Window.partitionBy("rank").orderBy(F.xxhash64("copy", "block", "rank"), "block", "copy")).cast("long"))
    shards = units.join(places, ["rank", "place"]).groupBy("rank", "block").agg(F.array_sort(F.collect_list(F.struct("copy", "shard"))).alias("units"))
    taken = blocks.select("rank", "block", "copies", "whole", "before", "rest", "words").join(shards, ["rank", "block"], "left").join(ends, ["rank", "block"], "left")
    partly = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest"))
    taken = taken.select(F.col("rank").alias("of rank"), F.col("block").alias("of block"), "copies", F.col("whole").alias("least"), "units", partly.alias("partly"), (F.col("rest") - F.col("before")).alias("need"), "last", "chosen").checkpoint()

    rows = with_source(here.select(F.struct(*[F.col(f"`{c}`") for c in here.columns]).alias("row"), F.col(f"`{source}`").cast("string").alias("source"), order.alias("h"))).select("row", "h", "rank", "source_size", "target", block)
    rows = rows.join(sized(taken), (F.col("rank") == F.col("of rank")) & (F.col("block") == F.col("of block")), "left")
    size = word_count(F.col("row")[text])
    copies = F.when(F.col("partly") & ~F.coalesce(turn(F.col("need"), size) <= F.col("last"), F.lit(False)) & ~F.coalesce(F.array_contains("chosen", F.col("h")), F.lit(False)), F.col("least")).otherwise(F.col("copies"))
    shard = F.when(copies > 0, F.transform(F.slice("units", 1, copies), lambda u: u["shard"])).otherwise(F.array().cast("array<long>"))
    return rows.select("row.*", F.struct(size.alias("size"), "source_size", "target", shard.alias("shards")).alias("mix"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every copy that it takes, with the columns of the document and its ``mix_shard``.

    Shards are separate partitions in random order, written as they are read in training.
    """
    planned = plan_mix(pack(docs).select("row", "text", F.col("row.source").alias("source"), F.col("row.doc_id").alias("doc_id")), **options)
    copies = planned.select("row", "text", F.posexplode("mix.shards").alias("copy", "shard"))
    shown = unpack(copies.withColumn("row", F.col("row").withField("mix_shard", F.col("shard")).withField("mix_copy", F.col("copy"))), [*[c for c in docs.columns if c.lower() not in ("mix_shard", "mix_copy")], "mix_shard", "mix_copy"])
    return shown.repartition("mix_shard").sortWithinPartitions("mix_shard", F.xxhash64("mix_copy", "doc_id", "text"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each document: words by source, target and copies."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    size = F.col("mix.size")
    return plan_mix(docs).select("doc_id", size.alias("size"), "mix.source_size", "mix.target", (size * F.size("mix.shards")).alias("taken"))
