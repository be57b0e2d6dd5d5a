"""Declared schemas and a loader for the shop's raw tables.

Every job reads its input with a declared schema, so a drifted file fails at
the scan instead of deep inside a plan, and Parquet scans prune to the columns
a job touches.  ``read_table(..., position=True)`` adds the row's place in the
stored table (``pos_file``, ``pos_row``); jobs whose semantics depend on
arrival order (watermarks, first-seen, tie breaks) order by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": _struct(("user_id", _L), ("item_id", _L), ("category_id", _I), ("behavior", _S), ("ts", _L)),
    "access_log": _struct(("line", _S)),
    "login_log": _struct(("user_id", _L), ("ip", _S), ("state", _S), ("ts", _L)),
    "order_log": _struct(("order_id", _L), ("event_type", _S), ("tx_id", _S), ("ts", _L)),
    "receipt_log": _struct(("tx_id", _S), ("channel", _S), ("ts", _L)),
    "ad_click_log": _struct(("user_id", _L), ("ad_id", _L), ("province", _S), ("city", _S), ("ts", _L)),
    "app_log": _struct(("line", _S)),
    "db_changes": _struct(
        ("seq", _L),
        ("database", _S),
        ("table_name", _S),
        ("op", _S),
        ("before", T.MapType(_S, _S, True)),
        ("after", T.MapType(_S, _S, True)),
        ("ts_ms", _L),
    ),
    "route_config": _struct(
        ("source_table", _S),
        ("operate_type", _S),
        ("sink_type", _S),
        ("sink_table", _S),
        ("sink_columns", _S),
        ("sink_pk", _S),
        ("sink_extend", _S),
    ),
    "visit_action": _struct(
        ("date", _S),
        ("user_id", _L),
        ("session_id", _S),
        ("page_id", _L),
        ("action_time", _S),
        ("search_keyword", _S),
        ("click_category_id", _L),
        ("click_product_id", _L),
        ("order_category_ids", _S),
        ("order_product_ids", _S),
        ("pay_category_ids", _S),
        ("pay_product_ids", _S),
        ("city_id", _L),
    ),
    "city_info": _struct(("city_id", _L), ("city_name", _S), ("area", _S)),
    "videos": _struct(
        ("video_id", _S),
        ("uploader", _S),
        ("age", _I),
        ("category", T.ArrayType(_S, True)),
        ("length", _I),
        ("views", _L),
        ("rate", T.FloatType()),
        ("ratings", _L),
        ("comments", _L),
        ("related_ids", T.ArrayType(_S, True)),
    ),
    "events": _struct(
        ("event_id", _L),
        ("ts", T.TimestampNTZType()),
        ("user_id", _L),
        ("event_type", _S),
        ("value", T.DoubleType()),
        ("props", _S),
    ),
    "documents": _struct(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
}

POSITION_COLUMNS = ("pos_file", "pos_row")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, position: bool = False) -> DataFrame:
    """Read table ``name`` stored under ``base`` with its declared schema.

    With ``position`` the result carries ``pos_file`` (the file's name) and
    ``pos_row`` (the row's index inside the file): together they give the
    stored, arrival order without any shuffle or global sort.

    All times in these tables are UTC and the jobs derive days and hours from
    them, so the session time zone is pinned to UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(base, name))
    if name == "events":
        # Readings are stored as UTC wall-clock times; sessions run in UTC.
        df = df.withColumn("ts", F.col("ts").cast(T.TimestampType()))
    if position:
        df = df.select(
            "*",
            F.col("_metadata.file_name").alias("pos_file"),
            F.col("_metadata.row_index").alias("pos_row"),
        )
    return df


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Watch ``folder`` for new files (optionally only names matching ``glob``) and read them as a stream."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def stream_table(
    spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None, position: bool = False
) -> DataFrame:
    """Read table ``name`` as a stream: ``name.parquet`` under ``base`` and any later ``name*.parquet`` landing there.

    Each of them may be a file or a folder of files, as Spark writes tables.
    With ``position`` each row carries its file name and row index, which
    order the rows of one file and, with sortable file names, the files too.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = stream_files(spark, f"{base.rstrip('/')}/{name}*.parquet", SCHEMAS[name], max_files_per_trigger=max_files_per_trigger)
    if name == "events":
        df = df.withColumn("ts", F.col("ts").cast(T.TimestampType()))
    if position:
        df = df.select("*", F.col("_metadata.file_name").alias("pos_file"), F.col("_metadata.row_index").alias("pos_row"))
    return df
