"""Parsers for raw log lines: web access lines and mobile app JSON records.

Parsing is built from Spark expressions (split, try_to_timestamp, from_json),
so bad lines become nulls plus a ``valid`` flag instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACCESS_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"
ACCESS_TIME_SHAPE = r"^\d{2}/\d{2}/\d{4}:\d{2}:\d{2}:\d{2}$"


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split ``IP USER - TIME ZONE METHOD URL`` lines into typed fields.

    A line is valid with exactly seven space-separated fields, a real
    ``dd/MM/yyyy:HH:mm:ss`` time (read as UTC; the zone field is ignored), a
    non-empty method and a URL starting with ``/``.  Other columns of
    ``lines`` (such as stored positions) are kept.
    """
    f = F.split(F.col(line_col), " ")
    clock = F.get(f, 3)
    ts = F.when(clock.rlike(ACCESS_TIME_SHAPE), F.try_to_timestamp(clock, F.lit(ACCESS_TIME_FORMAT)))
    valid = (
        (F.size(f) == 7)
        & ts.isNotNull()
        & (F.length(F.get(f, 5)) > 0)
        & F.get(f, 6).startswith("/")
    )
    valid = F.coalesce(valid, F.lit(False))
    keep = [c for c in lines.columns if c != line_col]
    return lines.select(
        F.col(line_col).alias("raw"),
        valid.alias("valid"),
        F.when(valid, F.get(f, 0)).alias("ip"),
        F.when(valid & (F.get(f, 1) != "-"), F.get(f, 1)).alias("user_id"),
        F.when(valid, ts).alias("ts"),
        F.when(valid, F.get(f, 5)).alias("method"),
        F.when(valid, F.get(f, 6)).alias("url"),
        *keep,
    )


# Fields of an app log record that the jobs read.  Everything else in the
# record is carried in the raw line.
APP_RECORD_SCHEMA = T.StructType(
    [
        T.StructField(
            "common",
            T.StructType(
                [T.StructField(k, T.StringType()) for k in ("ar", "ba", "ch", "is_new", "md", "mid", "os", "uid", "vc")]
            ),
        ),
        T.StructField("start", T.StringType()),
        T.StructField(
            "page",
            T.StructType(
                [
                    T.StructField("page_id", T.StringType()),
                    T.StructField("last_page_id", T.StringType()),
                    T.StructField("during_time", T.LongType()),
                    T.StructField("item", T.StringType()),
                    T.StructField("item_type", T.StringType()),
                    T.StructField("source_type", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "displays",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("display_type", T.StringType()),
                        T.StructField("item", T.StringType()),
                        T.StructField("item_type", T.StringType()),
                        T.StructField("order", T.IntegerType()),
                        T.StructField("pos_id", T.IntegerType()),
                    ]
                )
            ),
        ),
        T.StructField("err", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)


def _only_object(line: Column) -> Column:
    """A variant array that holds the text's JSON object, or null if the text is anything but one JSON object.

    The variant parser stops after the first value.  Put in an array, the text
    can go on only with a comma or ``]``; as a member of an object, only with a
    comma and a key.  No trailing text passes both.  An object may repeat a key,
    of which the last value counts; the parser takes that from the session.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"only":'), line, F.lit("}")))
    return F.when(line.rlike(r"^[ \t\r\n]*\{") & member.isNotNull(), listed)


def is_json_object(line: Column) -> Column:
    """True when the whole text is one strict JSON object (no scalars, arrays or trailing text)."""
    return _only_object(line).isNotNull()


def parse_app_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``good`` (the line is a JSON object) and ``rec`` (its typed fields) to app log lines."""
    parsed = lines.withColumn("parsed object", _only_object(F.col(line_col)))
    v = F.col("parsed object")
    rec = F.when(v.isNotNull(), F.try_variant_get(v, "$[0]", APP_RECORD_SCHEMA.simpleString()))
    return parsed.withColumns({"good": v.isNotNull(), "rec": rec}).drop("parsed object")
