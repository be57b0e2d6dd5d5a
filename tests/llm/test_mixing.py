"""The source mix: how near it comes to its targets, and the splitting tree; documents are made up for the tests."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from eventide.llm import mixing
from eventide.llm.mixing import mix_sources, plan_mix, split_blocks


def documents(spark, sizes):
    rows = [(i, "w " * n if n else None, s, "x", 1) for i, (s, n) in enumerate((s, n) for s, all_n in sizes.items() for n in all_n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, rank string, h int")


def test_small_sources_come_as_near_as_any_selection(spark):
    draw = random.Random(3)
    sizes = {s: [draw.choice([3, 40, 250, 700, 4000]) + draw.randrange(50) for _ in range(10)] for s in ["a", "b", "c", None]}
    got = plan_mix(documents(spark, sizes)).groupBy("source").agg(F.sum(F.col("mix.size") * F.size("mix.shards")).alias("taken"), F.first("mix.target").alias("target"), F.first("mix.source_size").alias("size")).collect()
    assert abs(sum(r.target for r in got) - sum(map(sum, sizes.values()))) < 1e-3
    for r in got:
        assert r["size"] == sum(sizes[r.source])
        rest = r.target % r["size"]
        best = min(abs(sum(some) - rest) for k in range(11) for some in itertools.combinations(sizes[r.source], k))
        assert abs(r.taken - r.target) <= best + 1e-6


def test_many_blocks_and_shards_meet_every_target(spark):
    draw = random.Random(5)
    sizes = {s: [draw.randrange(1, 60) for _ in range(n)] for s, n in {"a": 900, "b": 300, "c": 40, "d": 5}.items()}
    docs = documents(spark, sizes)
    options = {"block_words": 200, "shard_words": 2000}
    for r in plan_mix(docs, **options).groupBy("source").agg(F.sum(F.col("mix.size") * F.size("mix.shards")).alias("taken"), F.first("mix.target").alias("target"), F.max(F.size("mix.shards")).alias("most")).collect():
        assert abs(r.taken - r.target) <= max(1, 0.002 * r.target) and r.most <= 3
    mix = mix_sources(docs, **options)
    assert mix.select("mix_shard").distinct().count() > 4 and {"rank", "h"} <= set(mix.columns)


@pytest.mark.parametrize("one_by_one", [1, 1_000])
def test_the_tree_deals_exact_quotas(spark, monkeypatch, one_by_one):
    monkeypatch.setattr(mixing, "MANY_BLOCKS", one_by_one)
    quotas = {0: 700, 1: 90, 2: 1, 3: 0}
    dealt = split_blocks(spark.createDataFrame(list(quotas.items()), "rank long, blocks long"), 3).collect()
    assert {k: sum(r.blocks for r in dealt if r["rank"] == k) for k in quotas} == quotas
    shards = [sum(r.blocks for r in dealt if r.shard == i) for i in range(8)]
    assert max(shards) - min(shards) <= 1
    # A third of the tree's shards at least hold some of the second source, and none all of it.
    assert 3 <= len([r for r in dealt if r["rank"] == 1]) and max(r.blocks for r in dealt if r["rank"] == 1) < 45


def test_empty_texts_and_tables(spark):
    got = plan_mix(documents(spark, {"a": [0, 0], None: [0]})).collect()
    assert len(got) == 3 and all(r.mix.size == 0 for r in got)
    assert plan_mix(documents(spark, {"a": [1]}).limit(0)).collect() == []
