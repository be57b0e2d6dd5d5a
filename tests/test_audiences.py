"""Customer, search, page and retention reports: against SQL on the tables, and on rows made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventide.operators.aggregates import percentiles
from eventide.operators.joins import join_window
from eventide.operators.windows import rank_in_group, trailing_sums
from eventide.plans import applog, behavior, customers, visits, warehouse
from eventide.session import run_folder
from eventide.streaming import jobs
from tests.streams import split_table, stage


def test_trailing_sums_equal_brute_force_across_blocks(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice(["a", "b"]), draw.randrange(-500, 500), draw.randrange(9)) for i in range(600)]
    d = trailing_sums(spark.createDataFrame(rows, "id int, k string, s long, v int"), ["k"], "s", 60, {"n": F.lit(1), "total": F.col("v")})
    for r in d.collect():
        near = [v for _, k, s, v in rows if k == r.k and r.s - 60 <= s <= r.s]
        assert (r.n, r.total) == (len(near), sum(near))


def test_recent_spend_counts_both_bounds_and_the_same_second(spark):
    def order(seq, oid, user, at, total, op="create"):
        after = {"id": oid, "user_id": user, "create_time": at, "total_amount": total}
        return seq, "shop", "order_info", op, None, after, 0

    changes = [
        order(1, "1", "7", "2025-09-01 10:00:00", "5.00"), order(2, "2", "7", "2025-09-02 10:00:00", "1.50"), order(3, "3", "7", "2025-09-02 10:00:00", None),
        order(4, "4", "7", "2025-09-02 10:00:01", "2.00"), order(5, "1", "7", "2025-09-02 10:00:00", "99.00"), order(6, "5", None, "2025-09-02 10:00:00", "1.00"),
        order(7, "4", "7", "2025-09-02 10:00:01", "3.00", "update"), order(8, "6", "8", "2025-09-02 10:00:01", "4.00"),
    ]
    schema = "seq long, database string, table_name string, op string, before map<string,string>, after map<string,string>, ts_ms long"
    got = {r.order_id: (r.orders_24h, r.spend_24h) for r in customers.customer_recent_spend(spark.createDataFrame(changes, schema)).collect()}
    assert got == {1: (1, Decimal("5.00")), 2: (3, Decimal("6.50")), 3: (3, Decimal("6.50")), 4: (3, Decimal("3.50")), 6: (1, Decimal("4.00"))}


def test_windows_join_on_key_and_window(spark):
    left = spark.createDataFrame([("a", 1), ("a", 12), ("b", 3)], "k string, s long").select("k", F.timestamp_seconds("s").alias("t"))
    right = spark.createDataFrame([("a", 9), ("a", 10), ("c", 3)], "k string, s long").select("k", F.timestamp_seconds("s").alias("u"))
    seconds = join_window(left, right, "k", "t", "u", 10).select(F.unix_seconds("t"), F.unix_seconds("u")).collect()
    assert sorted(map(tuple, seconds)) == [(1, 9), (12, 10)]
    assert [r.k for r in join_window(left, right, "k", "t", "u", 10, "left_anti").collect()] == ["b"]


def test_search_words_and_the_splitter_in_sql(spark):
    rows = [("d", 1, "Red  red shoe"), ("d", 2, "RED"), ("d", 2, "red"), ("d", 3, " "), ("d", 3, "null"), ("e", 3, "shoe null")]
    actions = spark.createDataFrame(rows, "date string, user_id long, search_keyword string")
    got = {(r.date, r.word): (r.searches, r.users, r["rank"]) for r in visits.hot_search_words(actions).collect()}
    assert got == {("d", "red"): (3, 2, 1), ("d", "shoe"): (1, 1, 2), ("e", "shoe"): (1, 1, 1), ("e", "null"): (1, 1, 1)}
    visits.register_word_splitter(spark, "words_of")
    kept = spark.sql("SELECT t.user_id, word FROM {t} t LEFT JOIN LATERAL words_of(t.search_keyword) ON true", t=actions.where("date = 'd' AND user_id = 3")).collect()
    assert sorted((r.user_id, r.word or "") for r in kept) == [(3, ""), (3, "null")]


def test_ranks_leave_gaps_after_ties(spark):
    d = rank_in_group(spark.createDataFrame([("x", v) for v in (5, 5, 9, 1)] + [("y", 2)], "g string, v int"), ["g"], "v")
    assert sorted((r.g, r.v, r["rank"]) for r in d.collect()) == [("x", 1, 4), ("x", 5, 2), ("x", 5, 2), ("x", 9, 1), ("y", 2, 1)]


def test_landing_and_exit_pages(spark):
    actions = [("s", 1, "10:00", "x"), ("s", 1, "10:00", "x"), ("s", 2, "10:05", "x"), ("s", 1, "10:05", "x"), ("t", 3, "09:00", "x"), ("u", 1, "09:00", "x"), ("u", 4, "09:30", "x"), ("u", 1, "09:40", "x")]
    got = {r.page_id: tuple(r)[1:] for r in visits.landing_exit_pages(spark.createDataFrame(actions, "session_id string, page_id long, action_time string, other string")).collect()}
    assert got == {1: (4, 2, 1, 0, 0.25), 2: (1, 0, 1, 0, 1.0), 3: (1, 1, 1, 1, 1.0), 4: (1, 0, 0, 0, 0.0)}


def test_percentiles_are_values_that_occur(spark):
    rows = [("a", v) for v in (10, 20, 30, 40)] + [("b", 7), ("b", None)] + [(None, v) for v in range(1, 101)]
    d = percentiles(spark.createDataFrame(rows, "k string, v int"), ["k"], "v", {"p50": 50, "p95": 95, "top": 100})
    assert {r.k: tuple(r)[1:] for r in d.collect()} == {"a": (4, 20, 40, 40), "b": (1, 7, 7, 7), None: (100, 50, 95, 100)}


def test_usual_time_crosses_midnight(spark):
    hours = {1: [23, 1], 2: [6, 18], 3: [9, 9, 9]}
    rows = [(u, h * 3600 + 86_400 * i) for u, hs in hours.items() for i, h in enumerate(hs)]
    got = {r.user_id: r for r in customers.usual_active_time(spark.createDataFrame(rows, "user_id long, ts long")).collect()}
    assert min(got[1].usual_hour, 24 - got[1].usual_hour) < 1e-6 and got[2].usual_hour is None
    assert abs(got[3].usual_hour - 9) < 1e-6 and abs(got[3].strength - 1) < 1e-9


def test_wishes_without_a_purchase(spark):
    rows = [(1, 1, "cart"), (1, 1, "fav"), (1, 2, "buy"), (1, 2, "cart"), (2, 1, "fav"), (3, 1, "buy"), (3, 3, "pv"), (4, 1, "CART")]
    got = customers.unbought_wishes(spark.createDataFrame(rows, "user_id long, item_id long, behavior string")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, True, True), (2, 1, False, True)]


def test_arrivals_are_counted_once_across_a_restart(spark, sf0001, tmp_path):
    parts, landing, out = split_table(sf0001, "user_behavior", str(tmp_path / "parts"), 4), str(tmp_path / "landing"), run_folder(spark, "arrivals")
    stage(parts, landing, 2)
    first = jobs.arrival_rate_stream(spark, landing, out, max_files=1)
    before = {r.window_start: r["rows"] for r in first.collect()}
    stage(parts, landing, 4)
    after = {r.window_start: r["rows"] for r in jobs.arrival_rate_stream(spark, landing, out, max_files=1).collect()}
    assert all(after[w] >= n for w, n in before.items())
    assert sum(after.values()) == spark.read.parquet(f"{sf0001}/user_behavior.parquet").count()


def test_versions_go_on_when_nothing_changed(spark):
    def change(seq, op, ts, row):
        return seq, "shop", "sku_info", op, row if op == "delete" else None, None if op == "delete" else row, ts

    a, b = {"id": "1", "price": "2"}, {"id": "1", "price": None}
    rows = [
        change(5, "update", 50, b), change(1, "read", 10, a), change(2, "read", 20, dict(reversed(a.items()))), change(4, "update", 40, a), change(3, "update", 40, b),
        change(6, "delete", 60, a), change(7, "delete", 65, a), change(8, "create", 70, b), change(8, "create", 70, b), change(9, "update", 70, a), change(10, "read", 80, {"price": "1"}),
    ]
    schema = "seq long, database string, table_name string, op string, before map<string,string>, after map<string,string>, ts_ms long"
    d = warehouse.dim_history(spark.createDataFrame(rows, schema)).select(F.unix_millis("valid_from").alias("a"), F.unix_millis("valid_to").alias("b"), "row")
    assert sorted(((r.a, r.b, r.row) for r in d.collect()), key=lambda r: r[0]) == [(10, 50, a), (50, 60, b), (70, None, a)]


def test_funnel_steps_follow_each_other(spark):
    rows = [(1, 7, "pv", 10), (1, 7, "cart", 10), (1, 7, "buy", 12), (2, 7, "cart", 1), (2, 7, "pv", 5), (2, 7, "buy", 9), (3, 7, "buy", 9), (4, None, "pv", 1), (1, 8, "buy", 9)]
    d = behavior.category_funnel(spark.createDataFrame(rows, "user_id long, category_id int, behavior string, ts long"))
    assert [tuple(r) for r in d.collect()] == [(7, 2, 1, 1, 0.5)]


def test_funnel_finds_carts_between_view_and_purchase(spark):
    rows = [(user, 7, step, ts) for user, between in ((1, [6]), (2, []), (None, [5, 9])) for step, ts in [("cart", 1), ("pv", 5), ("buy", 9), ("cart", 20), *(("cart", t) for t in between)]]
    d = behavior.category_funnel(spark.createDataFrame(rows, "user_id long, category_id int, behavior string, ts long"))
    assert [tuple(r) for r in d.collect()] == [(7, 3, 3, 2, 2 / 3)]


def test_retention_judges_each_day_by_itself(spark):
    # Made-up collector lines: device a skips a day, b comes once, twice on that day.
    at = [("a", 0), ("a", 2), ("a", 2), ("b", 0), ("b", 0), ("c", 1)]
    lines = [(f'{{"common": {{"mid": "{m}"}}, "ts": {86_400_000 * d + 5}}}',) for m, d in at] + [('{"ts": 5}',), ("x",)]
    d = applog.app_retention(spark.createDataFrame(lines, "line string"))
    assert sorted((r.cohort_day.day, r.days_after, r.devices, r.cohort_size) for r in d.collect()) == [(1, 0, 2, 2), (1, 2, 1, 2), (2, 0, 1, 1)]
