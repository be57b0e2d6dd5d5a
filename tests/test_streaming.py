"""Streams over a table split into files, stopped midway and restarted, equal the batch results."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from eventide.plans import applog as P
from eventide.plans import streams as S
from eventide.plans import warehouse as W
from eventide.session import run_folder
from eventide.sources.tables import read_table
from eventide.streaming import jobs
from tests.oracle import assert_same_rows, normalized
from tests.streams import split_table, stage


def _staged(sf001, name, parts=3):
    scratch = tempfile.mkdtemp(prefix="eventide-stream-")
    paths = split_table(sf001, name, os.path.join(scratch, "all"), parts)
    return paths, os.path.join(scratch, "incoming")


def _same(a, b):
    assert normalized(a.collect()) == normalized(b.collect())


def test_dedup_behavior_restart(spark, sf001):
    paths, incoming = _staged(sf001, "user_behavior")
    out = run_folder(spark, "dedup-test")
    stage(paths, incoming, 1)
    jobs.dedup_behavior_stream(spark, incoming, out, max_files=1)
    stage(paths, incoming, 3)
    got = jobs.dedup_behavior_stream(spark, incoming, out, max_files=1)
    df = read_table(spark, sf001, "user_behavior")
    want = df.groupBy(*jobs.BEHAVIOR_COLS).agg(F.count(F.lit(1)).alias("copies"))
    _same(got, want)


def test_cdc_merge_restart(spark, sf001):
    paths, incoming = _staged(sf001, "db_changes")
    out = run_folder(spark, "cdc-test")
    stage(paths, incoming, 2)
    jobs.cdc_merge_stream(spark, incoming, out, buckets=8, max_files=1)
    stage(paths, incoming, 3)
    got = jobs.cdc_merge_stream(spark, incoming, out, buckets=8, max_files=1)
    _same(got, W.cdc_materialize(read_table(spark, sf001, "db_changes")))


def test_app_log_layers_restart(spark, sf001):
    paths, incoming = _staged(sf001, "app_log")
    out = run_folder(spark, "applog-test")
    stage(paths, incoming, 1)
    jobs.app_log_layers_stream(spark, incoming, out, max_files=1)
    stage(paths, incoming, 3)
    got = {r.layer: r.rows for r in jobs.app_log_layers_stream(spark, incoming, out, max_files=1).collect()}
    lines = read_table(spark, sf001, "app_log", position=True)
    q = P.log_quarantine(lines).first()
    split = {r.kind: r["count"] for r in P.log_split(lines).groupBy("kind").count().collect()}
    assert got == {"dirty": q.dirty, "start": split["start"], "page": split["page"], "display": P.log_displays(lines).count()}
    # With files arriving in stored order, the corrected flags equal the batch correction.
    stored = spark.read.parquet(f"{out}/start").unionByName(spark.read.parquet(f"{out}/page"))
    _same(stored.select("mid", "ts", "is_new", "is_new_fixed"), P.fix_new_visitor(lines).select("mid", "ts", "is_new", "is_new_fixed"))


def test_hot_items_stream_single_and_restart(spark, sf001):
    out = run_folder(spark, "hot-stream-test")
    got = jobs.hot_items_stream(spark, sf001, out, end_of_input=True)
    assert assert_same_rows(got, S.HOT_ITEMS_STREAM_SQL, sf001) > 0
    paths, incoming = _staged(sf001, "user_behavior", parts=4)
    out2 = run_folder(spark, "hot-stream-test")
    stage(paths, incoming, 2)
    early = jobs.hot_items_stream(spark, incoming, out2, max_files=1).collect()
    stage(paths, incoming, 4)
    again = jobs.hot_items_stream(spark, incoming, out2, max_files=1, end_of_input=True)
    _same(again, got)
    # What the first run emitted was final: open windows waited for their rows.
    assert early and set(early) <= set(got.collect())


def test_warehouse_stream_equals_batch(spark, sf001):
    paths, incoming = _staged(sf001, "db_changes")
    out = run_folder(spark, "warehouse-test")
    stage(paths, incoming, 3)
    shutil.copyfile(os.path.join(sf001, "route_config.parquet"), os.path.join(incoming, "route_config.parquet"))
    got = jobs.warehouse_stream(spark, incoming, out, max_files=1)
    want = W.payment_wide(read_table(spark, sf001, "db_changes"))
    _same(got.select(*W.PAYMENT_WIDE_COLUMNS), want)
    # Dimensions routed by the stream equal the batch state for the enriched columns.
    enriched = spark.read.parquet(f"{out}/order_enriched").drop("batch")
    _same(enriched, W.order_enrich(read_table(spark, sf001, "db_changes")))


def test_ad_daily_counts_stream(spark, sf001):
    from eventide.plans import ads as A

    paths, incoming = _staged(sf001, "ad_click_log")
    out = run_folder(spark, "ads-test")
    stage(paths, incoming, 1)
    jobs.ad_daily_counts_stream(spark, incoming, out, max_files=1)
    stage(paths, incoming, 3)
    got = jobs.ad_daily_counts_stream(spark, incoming, out, max_files=1)
    _same(got, A.ad_daily_counts(read_table(spark, sf001, "ad_click_log")))


def test_stream_entry_points_match_sql(spark, sf001):
    assert assert_same_rows(S.stream_dedup_behavior_report(spark, sf001), S.STREAM_DEDUP_BEHAVIOR_SQL, sf001) > 0
    assert assert_same_rows(S.app_log_layers_report(spark, sf001), S.APP_LOG_LAYERS_SQL, sf001) == 4


def test_ad_blacklist_stream(spark, sf001):
    from eventide.plans import ads as A

    out = run_folder(spark, "blacklist-single")
    single = jobs.ad_blacklist_stream(spark, sf001, out)
    _same(single, A.ad_blacklist(read_table(spark, sf001, "ad_click_log", position=True)))
    paths, incoming = _staged(sf001, "ad_click_log")
    out2 = run_folder(spark, "blacklist-restart")
    stage(paths, incoming, 1)
    jobs.ad_blacklist_stream(spark, incoming, out2, max_files=1)
    stage(paths, incoming, 3)
    again = jobs.ad_blacklist_stream(spark, incoming, out2, max_files=1)
    # Each user is blocked once, whatever the batching.
    users = [r.user_id for r in again.collect()]
    assert len(users) == len(set(users)) and set(users) == {r.user_id for r in single.collect()}


def test_order_status_stream_with_timers(spark, sf001):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from eventide.plans import orders as O

    paths, incoming = _staged(sf001, "order_log", parts=4)
    out = run_folder(spark, "order-status-stream")
    stage(paths, incoming, 2)
    jobs.order_status_stream(spark, incoming, out, max_files=1)
    stage(paths, incoming, 4)
    jobs.order_status_stream(spark, incoming, out, max_files=1)
    # A made-up closing event far in the future moves event time past every deadline.
    closing = pa.table({"order_id": [-1], "event_type": ["create"], "tx_id": [""], "ts": [4_000_000_000]})
    pq.write_table(closing, os.path.join(incoming, "order_log-999.parquet"))
    got = jobs.order_status_stream(spark, incoming, out, max_files=1).where("order_id <> -1")
    want = O.order_status(read_table(spark, sf001, "order_log"))
    _same(got, want)


def test_top_items_per_category_stream(spark, sf001):
    from eventide.operators.windows import top_n

    paths, incoming = _staged(sf001, "user_behavior")
    out = run_folder(spark, "topn-stream")
    stage(paths, incoming, 2)
    jobs.top_items_per_category_stream(spark, incoming, out, max_files=1)
    stage(paths, incoming, 3)
    got = jobs.top_items_per_category_stream(spark, incoming, out, max_files=1)
    df = read_table(spark, sf001, "user_behavior").where("behavior = 'pv' AND category_id IS NOT NULL")
    counts = df.groupBy("category_id", "item_id").agg(F.count(F.lit(1)).alias("views"))
    want = top_n(counts, ["category_id"], [F.col("views").desc(), F.col("item_id").asc()], 3)
    _same(got.select("category_id", "rank", "item_id", "views"), want.select("category_id", "rank", "item_id", "views"))


def read_table_like(spark, cols):
    rows = list(zip(cols["user_id"], cols["ip"], cols["state"], cols["ts"], ["f"] * 6, range(6)))
    return spark.createDataFrame(rows, "user_id long, ip string, state string, ts long, pos_file string, pos_row long")


def test_warehouse_stream_reads_tables_stored_as_folders(spark, sf0001, tmp_path):
    for table in ("db_changes", "route_config"):
        split_table(sf0001, table, str(tmp_path / f"{table}.parquet"), 3)
    got = jobs.warehouse_stream(spark, str(tmp_path), run_folder(spark, "warehouse-folder-test"))
    want = W.payment_wide_report(spark, sf0001)
    assert got.count() > 0
    _same(got.select(want.columns), want)


def test_dedup_stream_reads_tables_stored_as_folders(spark, sf0001, tmp_path):
    split_table(sf0001, "user_behavior", str(tmp_path / "user_behavior.parquet"), 3)
    got = jobs.dedup_behavior_stream(spark, str(tmp_path), run_folder(spark, "dedup-folder-test"))
    want = read_table(spark, sf0001, "user_behavior").groupBy(*jobs.BEHAVIOR_COLS).agg(F.count(F.lit(1)).alias("copies"))
    _same(got, want)


def test_dedup_stream_keeps_its_state_off_the_heap(spark, sf0001):
    out = run_folder(spark, "dedup-state-test")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    jobs.dedup_behavior_stream(spark, sf0001, out)
    for query in ("_ck_kept", "_ck_copies"):
        with open(f"{out.removeprefix('file:')}/{query}/offsets/0") as log:
            assert "RocksDBStateStoreProvider" in log.read()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) == before
