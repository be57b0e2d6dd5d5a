import pytest

from eventide.plans import traffic as T
from eventide.sources.tables import read_table
from tests.oracle import assert_same_rows

CASES = [
    ("access_log_ingest", lambda s, b: T.access_log_ingest(read_table(s, b, "access_log")), T.ACCESS_LOG_INGEST_SQL),
    ("hot_pages", lambda s, b: T.hot_pages(read_table(s, b, "access_log", position=True)), T.HOT_PAGES_SQL),
    ("late_rows", lambda s, b: T.late_rows(read_table(s, b, "access_log", position=True)), T.LATE_ROWS_SQL),
    (
        "hourly_partition_commit",
        lambda s, b: T.hourly_partition_commit(read_table(s, b, "access_log", position=True)),
        T.HOURLY_PARTITION_COMMIT_SQL,
    ),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_matches_sql(spark, request, table_set, name, fn, sql):
    base = request.getfixturevalue(table_set)
    assert assert_same_rows(fn(spark, base), sql, base) > 0


def test_prefix_max_small_chunks_equals_single_chunk(spark, sf001):
    from pyspark.sql import functions as F

    from eventide.operators.ordering import prefix_max

    df = read_table(spark, sf001, "user_behavior", position=True)
    a = prefix_max(df, "ts", "m", chunk_rows=1000).select("pos_row", "m")
    b = prefix_max(df, "ts", "m").select("pos_row", "m")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.where(F.col("m").isNull()).count() == 1


def test_late_rows_worked_example(spark):
    # Made-up access lines: one-minute windows every 5 s, 1 s disorder, 1 minute lateness.
    lines = [
        "10.0.0.1 - - 01/09/2025:10:26:52 +0000 GET /a",
        "10.0.0.1 - - 01/09/2025:10:24:50 +0000 GET /a",
        "10.0.0.1 - - 01/09/2025:10:24:54 +0000 GET /a",
        "10.0.0.1 - - 01/09/2025:10:23:50 +0000 GET /a",
        "10.0.0.1 - - 01/09/2025:10:24:55 +0000 GET /a",
    ]
    df = spark.createDataFrame([(l, "f", i) for i, l in enumerate(lines)], "line string, pos_file string, pos_row long")
    late = sorted(r.ts.strftime("%H:%M:%S") for r in T.late_rows(df, size_s=60, slide_s=5).collect())
    assert late == ["10:23:50", "10:24:50", "10:24:54"]


def test_hourly_partitions_rerun_keeps_committed_hours(spark, sf001):
    from pyspark.sql import functions as F

    from eventide.session import run_folder

    out = run_folder(spark, "hourly-test")
    lines = read_table(spark, sf001, "access_log", position=True)
    committed = T.write_hourly_partitions(lines, out).where(F.col("commit_position").isNotNull()).count()
    assert committed > 0
    n = spark.read.parquet(f"{out}/rows").count()
    assert n == T.access_log_ingest(read_table(spark, sf001, "access_log")).where("valid").count()
    T.write_hourly_partitions(lines, out)
    assert spark.read.parquet(f"{out}/rows").count() == n


def _hot_pages_brute(lines, size=600, slide=5, n=3, delay=1, lateness=60):
    import datetime as dt

    seen_max = None
    counts = {}
    for line in lines:
        f = line.split(" ")
        ts = int(dt.datetime.strptime(f[3], "%d/%m/%Y:%H:%M:%S").replace(tzinfo=dt.timezone.utc).timestamp())
        wm = None if seen_max is None else seen_max - delay
        seen_max = ts if seen_max is None else max(seen_max, ts)
        if f[5] != "GET" or f[6].endswith((".css", ".js", ".png", ".ico")):
            continue
        p = ts // slide
        for j in range(1, size // slide + 1):
            end = (p + j) * slide
            if wm is None or end + lateness > wm:
                counts[(end, f[6])] = counts.get((end, f[6]), 0) + 1
    by_end = {}
    for (end, url), c in counts.items():
        by_end.setdefault(end, []).append((-c, url))
    out = set()
    for end, items in by_end.items():
        for rank, (c, url) in enumerate(sorted(items)[:n], 1):
            out.add((end, rank, url, -c))
    return out


def test_hot_pages_made_up_brute_force(spark):
    import datetime as dt
    import random

    rng = random.Random(11)
    # Made-up log lines: a few popular pages, one-off tracking URLs, late and static rows.
    t = 1756684800
    lines = []
    for i in range(400):
        t += rng.choice([0, 1, 3, 20, 200, 700])
        ts = t - rng.choice([0, 0, 0, 30, 90, 400])
        url = rng.choice(["/", "/a", "/b", "/c.css", f"/t?id={i}", f"/u{i % 7}"])
        stamp = dt.datetime.fromtimestamp(ts, dt.timezone.utc).strftime("%d/%m/%Y:%H:%M:%S")
        lines.append(f"10.0.0.{i % 5} - - {stamp} +0000 {rng.choice(['GET', 'GET', 'POST'])} {url}")
    df = spark.createDataFrame([(l, "f", i) for i, l in enumerate(lines)], "line string, pos_file string, pos_row long")
    got = {(int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()), r.rank, r.url, r.views) for r in T.hot_pages(df).collect()}
    assert got == _hot_pages_brute(lines) and got
