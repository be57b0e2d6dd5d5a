"""Shards by the weighted hash tree: shares, movement and slots, on rows made up for the tests."""

import math

from pyspark.sql import functions as F

from eventide.llm import sharding
from eventide.llm.sharding import number_slots, place_documents, shard_places


def shards_of(spark, places, n=8000):
    return {r.doc_id: r.shard for r in place_documents(spark.range(n).withColumnRenamed("id", "doc_id"), places).collect()}


def test_shares_follow_the_weights(spark):
    places = [("a", "x", 0, 1.0), ("a", "x", 1, 3.0), ("a", "y", 2, 2.0), ("b", "x", 3, 2.0), ("b", "x", 4, 0.0)]
    found = list(shards_of(spark, places).values())
    for _, _, shard, weight in places:
        share = weight / 8
        assert abs(found.count(shard) - 8000 * share) <= 4 * math.sqrt(8000 * share * (1 - share)) + 1e-9


def test_a_new_shard_takes_documents_only_into_itself(spark):
    before, after = shards_of(spark, shard_places(16)), shards_of(spark, shard_places(16, 1))
    moved = {d for d in before if before[d] != after[d]}
    assert moved and {after[d] for d in moved} == {16}
    assert {before[d] for d in moved} == set(range(16))


def test_a_changed_weight_moves_nothing_between_other_subtrees(spark):
    old = [(r, k, i, 1.0) for i, (r, k) in enumerate([("a", "x"), ("a", "x"), ("a", "y"), ("a", "y"), ("b", "x"), ("c", "x")])]
    new = [(r, k, i, 2.0 if i == 1 else w) for r, k, i, w in old]
    before, after = shards_of(spark, old), shards_of(spark, new)
    moves = {(before[d], after[d]) for d in before if before[d] != after[d]}
    # Only region a grew, in it only rack x, and in that only shard 1: no subtree with its old weight gains.
    assert moves and all(to in (0, 1, 2, 3) for _, to in moves)
    assert all(to in (0, 1) for at, to in moves if at in (0, 1, 2, 3))
    assert all(to == 1 for at, to in moves if at in (0, 1))


def test_slots_have_no_gaps_however_many_parts(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PART_ROWS", 90)
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("x").alias("part"), F.lit(1).alias("row"), F.lit(2).alias("SLOT"))
    got = number_slots(place_documents(rows, shard_places(5))).collect()
    assert len(got) == 3000 and got[0].part == "x" and got[0].row == 1
    for shard in range(5):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_null_keys_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, None), (None, ""), (7, "a"), (7, "a"), (8, "long " * 100_000)], "doc_id long, text string")
    got = number_slots(place_documents(rows, shard_places(3))).collect()
    assert len(got) == 5 and all(r.shard is not None for r in got)
    assert len({r.shard for r in got if r.doc_id == 7}) == 1 and len({r.shard for r in got if r.doc_id is None}) == 1
    assert number_slots(place_documents(rows.limit(0), shard_places(3))).count() == 0
    assert {r.shard for r in place_documents(rows, [("a", "x", 0, 0.0)]).collect()} == {None}
