"""Operators checked against brute force on small made-up rows, including nulls and ties."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions import scalar as S
from eventide.operators import aggregates as A
from eventide.operators import joins as J
from eventide.operators.reshape import explode_aligned, flatten_nested, kv_to_map, map_to_kv


def test_join_interval_bounds_inclusive(spark):
    t0 = dt.datetime(2025, 9, 1)
    left = spark.createDataFrame([(1, t0), (2, t0)], "k long, t timestamp")
    right = spark.createDataFrame(
        [(1, t0 - dt.timedelta(seconds=3)), (1, t0 + dt.timedelta(seconds=5)), (1, t0 + dt.timedelta(seconds=6)), (2, None)],
        "rk long, rt timestamp",
    )
    got = J.join_interval(left, right, [("k", "rk")], "t", "rt", -3, 5).collect()
    assert sorted(r.rt for r in got) == [t0 - dt.timedelta(seconds=3), t0 + dt.timedelta(seconds=5)]


def test_join_asof_brute_force(spark):
    ev = [(1, dt.datetime(2025, 9, 1, h)) for h in (0, 3, 5, 9)] + [(2, dt.datetime(2025, 9, 1, 1)), (None, dt.datetime(2025, 9, 1, 1))]
    ver = [(1, dt.datetime(2025, 9, 1, 3), "b"), (1, dt.datetime(2025, 9, 1, 1), "a"), (1, dt.datetime(2025, 9, 2, 0), "c")]
    e = spark.createDataFrame(ev, "k long, t timestamp")
    v = spark.createDataFrame(ver, "k long, t timestamp, level string")
    got = {(r.k, r.t): r.level for r in J.join_asof(e, v, "k", "t", ["level"], F.floor(F.unix_seconds("t") / 7200)).collect()}
    for k, t in ev:
        cands = [x for x in ver if x[0] == k and x[1] <= t]
        want = max(cands)[2] if cands else None
        assert got[(k, t)] == want


def test_null_aware_anti_join(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "a long")
    assert sorted(r.a for r in J.anti_join_null_aware(left, spark.createDataFrame([(1,)], "b long"), "a", "b").collect()) == [2]
    assert J.anti_join_null_aware(left, spark.createDataFrame([(1,), (None,)], "b long"), "a", "b").count() == 0


def test_symmetric_difference_and_default(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k long, a string")
    b = spark.createDataFrame([(2, "z"), (3, "w")], "k long, b string")
    assert sorted(r.k for r in J.symmetric_difference(a, b, ["k"]).collect()) == [1, 3]
    got = {r.k: r.b for r in J.lookup_with_default(a, b, "k", "b", "none", broadcast_rows=10).collect()}
    assert got == {1: "none", 2: "z"}


def test_zip_rows(spark):
    a = spark.createDataFrame([(i,) for i in range(50)], "x long")
    b = spark.createDataFrame([(100 - i,) for i in range(50)], "y long")
    got = J.zip_rows(a, b, [F.col("x")], [F.col("y")]).collect()
    assert sorted((r.x, r.y) for r in got) == [(i, 51 + i) for i in range(50)]


def test_aggregates(spark):
    df = spark.createDataFrame([("a", 5), ("a", -3), ("a", -7), ("b", -1), ("b", None)], "k string, v long")
    salted = {r.k: (r.sum_v, r["count"]) for r in A.agg_salted(df, ["k"], "v").collect()}
    assert salted == {"a": (-5, 3), "b": (-1, 2)}
    top = sorted((r.k, r.v, r.rank) for r in A.top_two(df, "k", "v").collect())
    assert top == [("a", -3, 2), ("a", 5, 1), ("b", -1, 1)]
    ext = {r.k: r.v for r in A.arg_extreme(df.where("v IS NOT NULL"), ["k"], ["v"], "min").collect()}
    assert ext == {"a": -7, "b": -1}
    means = df.groupBy("k").agg(A.integer_mean(F.col("v")).alias("m")).collect()
    assert {r.k: r.m for r in means} == {"a": -1, "b": -1}


def test_scalar_functions(spark):
    df = spark.createDataFrame([("a,b,,", None, 3)], "s string, n long, m long")
    r = df.select(
        S.split_dropping_trailing(F.col("s"), ",").alias("parts"),
        S.greatest_strict(F.col("n"), F.col("m")).alias("g"),
        S.length_or_zero(F.col("n").cast("string")).alias("len"),
        S.element_one_based(F.array(F.lit(1), F.lit(2)), 5).alias("oob"),
    ).first()
    assert r.parts == ["a", "b"] and r.g is None and r.len == 0 and r.oob is None


def test_reshape(spark):
    df = spark.createDataFrame([(1, ["a", "b"], [10, 20], {"x": "1", "y": "2"})], "id long, names array<string>, vals array<long>, m map<string,string>")
    rows = explode_aligned(df.drop("m"), ["names", "vals"], position="pos").collect()
    assert [(r.pos, r.names, r.vals) for r in rows] == [(1, "a", 10), (2, "b", 20)]
    text = df.select(map_to_kv(F.col("m")).alias("t")).first().t
    assert text == "x=1;y=2"
    back = spark.createDataFrame([(text,)], "t string").select(kv_to_map(F.col("t")).alias("m")).first().m
    assert back == {"x": "1", "y": "2"}
    nested = spark.createDataFrame([((1, (2, "z")), [1])], "a struct<b:int,c:struct<d:int,e:string>>, arr array<int>")
    assert flatten_nested(nested).columns == ["a.b", "a.c.d", "a.c.e", "arr"]


def test_hash_code_matches_java(spark):
    from eventide.functions.hashing import java_string_hash, scaled_hash_code

    def java(s):
        h = 0
        for ch in s:
            h = (31 * h + ord(ch)) & 0xFFFFFFFF
        return h - (1 << 32) if h >= 1 << 31 else h

    words = ["", "a", "hello world", "zzzzzzzzzzzzzzzz"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = df.select(java_string_hash(F.col("w")).alias("h"), scaled_hash_code(F.col("w")).alias("s")).collect()
    for w, r in zip(words, got):
        assert r.h == java(w)
        x = (java(w) * 10) & 0xFFFFFFFF
        assert r.s == (x - (1 << 32) if x >= 1 << 31 else x)


def test_delimited_and_messages(spark):
    from eventide.sources.files import decode_messages, parse_delimited

    # Made-up log lines: one good, one with a bad number, one short.
    lines = spark.createDataFrame([("1,pv,10",), ("2,pv,x",), ("3,pv",)], "line string")
    got = [(r.id, r.valid) for r in parse_delimited(lines, "id long, kind string, ts long", ",").collect()]
    assert got == [(1, True), (2, False), (3, False)]
    recs = spark.createDataFrame([('{"a": 1}', 0), ("not json", 1)], "value string, offset long")
    assert [tuple(r) for r in decode_messages(recs, "json", "a long").collect()] == [(0, 1)]


def test_project_range_and_similar_to(spark):
    from eventide.operators.reshape import project_range, similar_to

    df = spark.createDataFrame([(1, 2, 3, 4, "abc")], "a int, b int, c int, d int, s string")
    assert project_range(df, [(2, 4)], [(3, 3)]).columns == ["b", "d"]
    assert df.select(similar_to(F.col("s"), "a%c").alias("m"), similar_to(F.col("s"), "(x|a)b").alias("n")).first() == (True, False)
