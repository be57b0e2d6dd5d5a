import pytest

from eventide.plans import warehouse as W
from eventide.session import run_folder
from eventide.sources.tables import read_table
from tests.oracle import assert_same_rows


def _ch(spark, base):
    return read_table(spark, base, "db_changes")


def _cfg(spark, base):
    return read_table(spark, base, "route_config")


CASES = [
    ("cdc_normalize", lambda s, b: W.cdc_normalize(_ch(s, b)), W.CDC_NORMALIZE_SQL),
    ("cdc_materialize", lambda s, b: W.cdc_materialize(_ch(s, b)), W.CDC_MATERIALIZE_SQL),
    ("cdc_route", lambda s, b: W.cdc_route(_ch(s, b), _cfg(s, b)), W.CDC_ROUTE_SQL),
    ("dim_upsert", lambda s, b: W.dim_upsert(_ch(s, b), _cfg(s, b)), W.DIM_UPSERT_SQL),
    ("order_wide", lambda s, b: W.order_wide(_ch(s, b)), W.ORDER_WIDE_SQL),
    ("order_enrich", lambda s, b: W.order_enrich(_ch(s, b)), W.ORDER_ENRICH_SQL),
    ("payment_wide", lambda s, b: W.payment_wide(_ch(s, b)), W.PAYMENT_WIDE_SQL),
    ("merge_partial_rows", lambda s, b: W.merge_partial_rows(_ch(s, b)), W.MERGE_PARTIAL_ROWS_SQL),
    ("order_status_as_of", lambda s, b: W.order_status_as_of(_ch(s, b)), W.ORDER_STATUS_AS_OF_SQL),
    ("order_user_level_asof", lambda s, b: W.order_user_level_asof(_ch(s, b)), W.ORDER_USER_LEVEL_ASOF_SQL),
    ("daily_incremental_extract", lambda s, b: W.daily_incremental_extract(_ch(s, b)), W.DAILY_INCREMENTAL_EXTRACT_SQL),
    ("latest_order_per_user", lambda s, b: W.latest_order_per_user(_ch(s, b)), W.LATEST_ORDER_PER_USER_SQL),
    ("order_ntile", lambda s, b: W.order_ntile(_ch(s, b)), W.ORDER_NTILE_SQL),
    ("order_count_bands", lambda s, b: W.order_count_bands(_ch(s, b)), W.ORDER_COUNT_BANDS_SQL),
    ("order_amount_stats", lambda s, b: W.order_amount_stats(_ch(s, b)), W.ORDER_AMOUNT_STATS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_matches_sql(spark, request, table_set, name, fn, sql):
    base = request.getfixturevalue(table_set)
    assert assert_same_rows(fn(spark, base), sql, base) > 0


def test_daily_extract_rerun_is_stable(spark, sf001):
    from eventide.session import run_folder

    out = run_folder(spark, "extract-test")
    first = W.write_daily_extract(_ch(spark, sf001), out).collect()
    second = W.write_daily_extract(_ch(spark, sf001), out).collect()
    assert sorted(map(str, first)) == sorted(map(str, second)) and first


def test_dropped_routes_cover_every_unrouted_change(spark, sf001):
    from pyspark.sql import functions as F

    changes, config = _ch(spark, sf001), _cfg(spark, sf001)
    routed = W.cdc_route(changes, config).count()
    deletes = changes.where(F.col("op") == "delete").count()
    dropped = W.dropped_routes(changes, config)
    dropped_non_delete = dropped.where(F.col("type") != "delete").agg(F.sum("changes")).first()[0] or 0
    assert routed + dropped_non_delete + deletes == changes.count()


def test_routes_are_delivered_to_their_sinks(spark):
    # The changes and rules are made up for this test.
    changes = [(1, "s", "t", "create", None, {"id": "1", "a": "x", "b": "y"}, 0), (1, "s", "t", "create", None, {"id": "1", "a": "x", "b": "y"}, 0),
               (2, "s", "d", "read", None, {"id": "5", "n": "old"}, 0), (3, "s", "d", "read", None, {"id": "5", "n": "new"}, 0), (4, "s", "d", "update", None, {"id": "5"}, 0),
               (5, "s", "t", "delete", {"id": "1"}, None, 0)]
    rules = [("t", "insert", "kafka", "fact_t", "id,a", None, None), ("d", "read", "hbase", "dim_d", "id,n", "id", None)]
    d = spark.createDataFrame(changes, "seq long, database string, table_name string, op string, before map<string,string>, after map<string,string>, ts_ms long")
    config = spark.createDataFrame(rules, "source_table string, operate_type string, sink_type string, sink_table string, sink_columns string, sink_pk string, sink_extend string")
    out = run_folder(spark, "routes")
    assert W.write_routes(d, config, out).columns == ["seq", "table_name", "type", "sink_type", "sink_table", "data"]
    assert [r.data for r in spark.read.parquet(f"{out}/routed/sink_type=kafka/sink_table=fact_t").collect()] == [{"id": "1", "a": "x"}] * 2
    assert [tuple(r) for r in spark.read.parquet(f"{out}/dimensions/dim_d").collect()] == [("5", "new")]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/dropped_keys").collect()] == [("t", "insert", "b", 2)]
    assert {tuple(r) for r in spark.read.parquet(f"{out}/dropped_changes").collect()} == {("d", "update", 1), ("t", "delete", 1)}


def test_scale_conf_sizes_partitions():
    from eventide.session import scale_conf

    conf = scale_conf(100 * (1 << 40), cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 2 * (100 * (1 << 40) // (128 << 20))
    assert int(scale_conf(1 << 20, cores=8)["spark.sql.shuffle.partitions"]) == 16
