import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators.patterns import SeqStep, Step, match_rows, pattern_sequence
from eventide.sources.tables import read_table


def _rising_brute(rows, duration):
    out = []
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    for user, rs in by.items():
        rs.sort(key=lambda r: (r[1], r[2], r[3]))
        timer = armed = None
        for i, (_, ts, _, v) in enumerate(rs):
            if i == 0:
                continue
            prev = rs[i - 1][3]
            if timer is not None and ts >= timer:
                out.append((user, armed, timer))
                timer = armed = None
            if v > prev and timer is None:
                timer, armed = ts + duration, ts
            if v <= prev:
                timer = armed = None
        if timer is not None:
            out.append((user, armed, timer))
    return sorted(out, key=repr)


def _ticker(spark, prices):
    # Made-up ticker prices, one per second.
    return spark.createDataFrame([("XYZ", float(i), p) for i, p in enumerate(prices)], "symbol string, t double, price long")


def _sum_a(m):
    return {"sum_price": sum(r["price"] for r in m.rows("A"))}


@pytest.mark.parametrize(
    "skip,want",
    [("past_last_row", [26, 17]), ("to_next_row", [26, 24, 25, 22, 17]), ("to_last:A", [26, 25, 17])],
)
def test_match_rows_skip_modes(spark, skip, want):
    steps = [Step("A", lambda r, m: sum(x["price"] for x in m.rows("A")) < 30, 1, None), Step("C")]
    df = _ticker(spark, [7, 9, 10, 5, 10, 7, 14])
    got = match_rows(df, ["symbol"], ["t"], steps, _sum_a, "symbol string, sum_price long", skip)
    assert [r.sum_price for r in got.orderBy("sum_price").collect()] == sorted(want)


def test_match_rows_skip_to_first_of_first_step_is_rejected(spark):
    steps = [Step("A", lambda r, m: True, 1, None), Step("C")]
    with pytest.raises(ValueError):
        match_rows(_ticker(spark, [1, 2]), ["symbol"], ["t"], steps, _sum_a, "symbol string, sum_price long", "to_first:A")


@pytest.mark.parametrize("greedy,want", [(True, [16]), (False, [13, 16])])
def test_match_rows_greedy_and_reluctant(spark, greedy, want):
    steps = [
        Step("A", lambda r, m: r["price"] > 10),
        Step("B", lambda r, m: r["price"] < 15, 0, None, greedy),
        Step("C", lambda r, m: r["price"] > 12),
    ]
    df = _ticker(spark, [10, 11, 12, 13, 14, 16])
    got = match_rows(df, ["symbol"], ["t"], steps, lambda m: {"last_price": m.last("C")["price"]}, "symbol string, last_price long")
    assert sorted(r.last_price for r in got.collect()) == want


def test_match_rows_within(spark):
    # Made-up prices every 20 minutes: the only drop of more than 10 within one hour is 15 -> 1.
    prices = [20, 17, 18, 11, 14, 9, 15, 14, 24, 1, 19]
    df = spark.createDataFrame([("ACME", i * 1200.0, p) for i, p in enumerate(prices)], "symbol string, t double, price long")
    steps = [
        Step("A"),
        Step("B", lambda r, m: r["price"] > m.first("A")["price"] - 10, 0, None),
        Step("C", lambda r, m: r["price"] < m.first("A")["price"] - 10),
    ]
    got = match_rows(
        df, ["symbol"], ["t"], steps, lambda m: {"drop": m.first("A")["price"] - m.last("C")["price"]}, "symbol string, drop long",
        within=3600.0,
    )
    assert [r.drop for r in got.collect()] == [14]


def test_pattern_sequence_strict_and_timeout(spark):
    # Made-up event types per key and second.
    rows = [(1, 0.0, 1, "a"), (1, 1.0, 2, "x"), (1, 2.0, 3, "b"), (2, 0.0, 4, "a"), (2, 1.0, 5, "b"), (3, 0.0, 6, "a"), (3, 50.0, 7, "b")]
    df = spark.createDataFrame(rows, "k long, t double, id long, e string")
    relaxed = [SeqStep("a", lambda r: r["e"] == "a"), SeqStep("b", lambda r: r["e"] == "b")]
    strict = [SeqStep("a", lambda r: r["e"] == "a"), SeqStep("b", lambda r: r["e"] == "b", contiguity="next")]
    got = {(r.k, r.kind, tuple(r.ids)) for r in pattern_sequence(df, ["k"], ["t", "id"], relaxed, 10.0, "id").collect()}
    assert got == {(1, "match", (1, 3)), (2, "match", (4, 5)), (3, "timeout", (6,))}
    got = {(r.k, r.kind, tuple(r.ids)) for r in pattern_sequence(df, ["k"], ["t", "id"], strict, 10.0, "id").collect()}
    assert got == {(2, "match", (4, 5)), (3, "timeout", (6,))}


def test_pattern_sequence_blocks_do_not_change_results(spark, sf001):
    ev = read_table(spark, sf001, "events").where("value IS NOT NULL").select(
        "user_id", (F.unix_micros("ts") / 1e6).alias("t"), "event_id", "event_type"
    )
    steps = [SeqStep("signup", lambda r: r["event_type"] == "signup"), SeqStep("purchase", lambda r: r["event_type"] == "purchase")]
    small = pattern_sequence(ev, ["user_id"], ["t", "event_id"], steps, 86400.0, "event_id", block=86400.0)
    large = pattern_sequence(ev, ["user_id"], ["t", "event_id"], steps, 86400.0, "event_id", block=1e12)
    a = sorted((r.user_id, r.kind, tuple(r.ids)) for r in small.collect())
    b = sorted((r.user_id, r.kind, tuple(r.ids)) for r in large.collect())
    assert a == b and a


@pytest.mark.parametrize("skip", ["past_last_row", "to_next_row", "to_last:A"])
def test_match_rows_blocks_do_not_change_results(spark, skip):
    import random

    rng = random.Random(3)
    # Made-up prices, one per second, for two symbols and a null key.
    rows = [(sym, float(i), rng.randint(1, 15)) for sym in ("XYZ", "ABC", None) for i in range(400)]
    df = spark.createDataFrame(rows, "symbol string, t double, price long")
    steps = [Step("A", lambda r, m: sum(x["price"] for x in m.rows("A")) < 30, 1, None), Step("C")]

    def measures(m):
        return {"start": m.first()["t"], "sum_price": sum(r["price"] for r in m.rows("A"))}

    schema = "symbol string, start double, sum_price long"
    whole = match_rows(df, ["symbol"], ["t"], steps, measures, schema, skip, within=10.0, block=1e9)
    split = match_rows(df, ["symbol"], ["t"], steps, measures, schema, skip, within=10.0, block=10.0)
    a = sorted((r.symbol or "", r.start, r.sum_price) for r in whole.collect())
    b = sorted((r.symbol or "", r.start, r.sum_price) for r in split.collect())
    assert a == b and len(a) > 50
