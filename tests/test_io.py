"""Sources and sinks: round trips through files, snapshots, counters and an embedded database."""

import os
import tempfile

import pytest

from eventide.session import run_folder
from eventide.sinks import keyed as K
from eventide.sources import files as SR


def test_csv_with_array_column_and_whole_files(spark):
    folder = tempfile.mkdtemp(prefix="eventide-io-")
    # Made-up catalogue lines: tab separated, categories joined by '&'.
    with open(os.path.join(folder, "v.tsv"), "w") as f:
        f.write("v1\tu1\tMusic&Comedy\nv2\tu2\tNews\n")
    df = SR.scan_csv(spark, folder, "video_id string, uploader string, category string", sep="\t", array_columns=["category"])
    assert {r.video_id: r.category for r in df.collect()} == {"v1": ["Music", "Comedy"], "v2": ["News"]}
    whole = SR.scan_whole_files(spark, os.path.join(folder, "*.tsv")).collect()
    assert len(whole) == 1 and whole[0].content.startswith("v1")


def test_upsert_snapshot_is_replay_safe(spark):
    root = run_folder(spark, "upsert-test")
    b0 = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "id long, v string, seq long")
    b1 = spark.createDataFrame([(1, "c", 2), (3, "d", 2)], "id long, v string, seq long")
    K.upsert_snapshot(b0, root, ["id"], "seq", 0)
    K.upsert_snapshot(b1, root, ["id"], "seq", 1)
    K.upsert_snapshot(b1, root, ["id"], "seq", 1)
    got = {r.id: r.v for r in K.current_snapshot(spark, root).collect()}
    assert got == {1: "c", 2: "b", 3: "d"}


def test_additive_upsert_replay(spark):
    root = run_folder(spark, "additive-test")
    b = spark.createDataFrame([("x", 2), ("y", 1)], "k string, n long")
    K.additive_upsert(b, root, ["k"], "n", 0)
    K.additive_upsert(b, root, ["k"], "n", 1)
    totals = K.additive_upsert(b, root, ["k"], "n", 1)
    assert {r.k: r.n for r in totals.collect()} == {"x": 4, "y": 2}


def test_documents_and_messages(spark):
    df = spark.createDataFrame([(1, None, "t")], "id long, a string, b string")
    doc = K.as_documents(df, "id").first()
    assert doc._id == "1" and '"a":null' in doc.doc
    msg = K.as_messages(df, ["id", "b"], topic="dwd_x").first()
    assert msg.key == "1|t" and msg.topic == "dwd_x"


def test_jdbc_round_trip_embedded(spark):
    url = "jdbc:derby:memory:eventide;create=true"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    try:
        K.sink_jdbc(df, url, "T_ITEMS", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, mode="overwrite")
    except Exception as err:  # the embedded driver is optional on the classpath
        pytest.skip(f"embedded database unavailable: {type(err).__name__}")
    back = SR.scan_jdbc(spark, url, "T_ITEMS", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a"), (2, "b")]
