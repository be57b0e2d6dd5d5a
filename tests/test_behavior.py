import pytest
from pyspark.sql import functions as F

from eventide.plans import behavior as B
from eventide.sources.tables import read_table
from tests.oracle import assert_same_rows

CASES = [
    ("hot_items", B.hot_items, B.HOT_ITEMS_SQL),
    ("page_views", B.page_views, B.PAGE_VIEWS_SQL),
    ("unique_visitors", B.unique_visitors, B.UNIQUE_VISITORS_SQL),
    ("category_reach", B.category_reach, B.CATEGORY_REACH_SQL),
    ("behavior_pivot", B.behavior_pivot, B.BEHAVIOR_PIVOT_SQL),
    ("user_sessions", B.user_sessions, B.USER_SESSIONS_SQL),
    ("cumulative_page_views", B.cumulative_page_views, B.CUMULATIVE_PAGE_VIEWS_SQL),
    ("sample_bucket", B.sample_bucket, B.SAMPLE_BUCKET_SQL),
    ("unique_visitors_bitmap", B.unique_visitors_bitmap, B.UNIQUE_VISITORS_BITMAP_SQL),
    ("partitioned_behavior", B.partitioned_behavior, B.BEHAVIOR_PARTITIONED_WRITE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_matches_sql(spark, request, table_set, name, fn, sql):
    base = request.getfixturevalue(table_set)
    n = assert_same_rows(fn(read_table(spark, base, "user_behavior")), sql, base)
    assert n > 0


def test_bitmap_slots_bound_exact_count(spark, sf001):
    df = read_table(spark, sf001, "user_behavior")
    slots = {r.window_end: r.uv_slots for r in B.unique_visitors_bitmap(df).collect()}
    exact = {r.window_end: r.uv for r in B.unique_visitors(df).collect()}
    assert slots.keys() == exact.keys()
    assert all(slots[k] <= exact[k] for k in slots)


def test_bitmap_slot_matches_reference_hash(spark):
    # The slot of a made-up id computed with Python integers, wrapped at 64 bits.
    def slot(uid: int) -> int:
        h = 0
        for ch in str(uid):
            h = (h * 61 + ord(ch)) & ((1 << 64) - 1)
        return h & ((1 << 29) - 1)

    from eventide.functions.hashing import polynomial_slot

    ids = [0, 7, 123456789, 900000002, 9223372036854775807]
    df = spark.createDataFrame([(i,) for i in ids], "uid long")
    got = [r.s for r in df.select(polynomial_slot(F.col("uid").cast("string"), 61, 29).alias("s")).collect()]
    assert got == [slot(i) for i in ids]


def test_approx_uv_within_bound(spark, sf001):
    df = read_table(spark, sf001, "user_behavior")
    approx = {r.window_start: r.uv_estimate for r in B.unique_visitors_approx(df).collect()}
    exact = {r.window_start: r.uv for r in B.unique_visitors(df).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        bound = 0.05 * e if e >= 1000 else 2
        assert abs(approx[k] - e) <= bound


def test_sample_rows_is_sub_multiset(spark, sf001):
    df = read_table(spark, sf001, "user_behavior")
    n = df.count()
    s = B.sample_rows(df)
    k = s.count()
    assert abs(k - 0.01 * n) <= 5 * (0.01 * 0.99 * n) ** 0.5
    assert s.exceptAll(df).count() == 0
    assert sorted(s.collect()) == sorted(B.sample_rows(df).collect())


def test_partitioned_write_round_trip_and_rerun(spark, sf001):
    from eventide.session import run_folder

    df = read_table(spark, sf001, "user_behavior")
    path = run_folder(spark, "partitioned-test")
    first = B.write_behavior_partitions(df, path)
    expected = B.partitioned_behavior(df)
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    # Rewriting one day replaces only that day's partitions.
    one_day = df.where(F.to_date(F.timestamp_seconds("ts")) == F.lit("2025-09-02").cast("date"))
    again = B.write_behavior_partitions(one_day, path)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_window_early_fire_matches_sql(spark, request, table_set):
    base = request.getfixturevalue(table_set)
    assert assert_same_rows(B.window_early_fire(read_table(spark, base, "user_behavior")), B.WINDOW_EARLY_FIRE_SQL, base) > 0


def test_sessions_cross_midnight_brute_force(spark):
    import random

    from eventide.operators.windows import sessionize

    rng = random.Random(7)
    rows = []
    for user in (1, 2, None):
        t = 1756684800 - 3600
        for _ in range(300):
            t += rng.choice([5, 60, 600, 1799, 1800, 1801, 7200, 40000])
            rows.append((user, t))
    rows += [(1, rows[3][1]), (1, rows[3][1])]  # repeated times
    df = spark.createDataFrame(rows, "user_id long, ts long").withColumn("event_time", F.timestamp_seconds("ts"))
    got = {(r.user_id, r.ts, r.s.timestamp()) for r in sessionize(df, ["user_id"], "event_time", 1800, out="s").collect()}
    want = set()
    for user in (1, 2, None):
        start = prev = None
        for t in sorted(t for u, t in rows if u == user):
            if prev is None or t - prev >= 1800:
                start = t
            want.add((user, t, float(start)))
            prev = t
    assert got == want
