"""Cases that once gave wrong results, on small rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from eventide.operators.aggregates import weighted_integer_mean
from eventide.operators.joins import anti_join_null_aware
from eventide.operators.ordering import global_ordinal
from eventide.plans.traffic import write_hourly_partitions
from eventide.session import run_folder
from eventide.sources.logs import is_json_object


@pytest.mark.parametrize(
    ("line", "good"),
    [
        ('{"a":1}', True), (' {"a":{"b":[1,"}"]}} ', True), ("{}", True), ('{"a":1,"a":{"b":1,"b":2}}', True), ('{"a":1},', False), ('{"a":1}}', False), ('{"a":1}]', False),
        ('{"a":1} ,{"b":2}', False), ('{"a":1},"b":2', False), ('{"a":1} x', False), ("[1]", False), ("1", False), ("", False), (None, False),
    ],
)
def test_only_whole_json_objects_are_good(spark, line, good):
    row = spark.createDataFrame([(line,)], "line string").select(is_json_object(F.col("line"))).first()
    assert row[0] is good


def test_ordinals_are_unique_with_more_columns(spark, tmp_path):
    rows = spark.range(200_000).select((F.col("id") * 7919 % 200_003).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    global_ordinal(rows, ["k"]).write.parquet(f"{tmp_path}/numbered")
    got = spark.read.parquet(f"{tmp_path}/numbered").agg(F.count_distinct("ordinal"), F.min("ordinal"), F.max("ordinal")).first()
    assert tuple(got) == (200_000, 1, 200_000)


def test_not_in_an_empty_table_keeps_null_keys(spark):
    left = spark.createDataFrame([(1,), (None,)], "k int")
    assert anti_join_null_aware(left, spark.createDataFrame([], "r int"), "k", "r").count() == 2


def test_weighted_mean_truncates_below_zero(spark):
    assert spark.createDataFrame([(-3, 1), (-4, 1)], "v int, w int").select(weighted_integer_mean(F.col("v"), F.col("w"))).first()[0] == -3


def test_hourly_partitions_keep_rows_and_commits_when_only_new_lines_come(spark):
    def batch(name, *clocks):
        rows = [(f"10.0.0.1 - - 01/09/2025:{c} +0000 GET /a", name, i) for i, c in enumerate(clocks)]
        return spark.createDataFrame(rows, "line string, pos_file string, pos_row long")

    out = run_folder(spark, "hourly-batches")
    write_hourly_partitions(batch("f1", "00:10:00", "04:05:00"), out)
    write_hourly_partitions(batch("f2", "04:20:00"), out)
    report = {r.hour_start.hour: r for r in write_hourly_partitions(batch("f3", "00:30:00", "04:40:00"), out).collect()}
    rows = {r.hour: r["count"] for r in spark.read.parquet(f"{out}/rows").groupBy("hour").count().collect()}
    assert rows == {0: 1, 4: 3}
    assert report[0].commit_position == 2
    assert report[0].rows_after_commit == 1
