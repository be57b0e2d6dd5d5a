"""Change-feed envelopes and typed images.

Change records carry ``before`` and ``after`` images as ``map<string,string>``.
These helpers normalise the envelope and turn the text images of the shop's
tables into typed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def empty_image() -> Column:
    return F.create_map().cast("map<string,string>")


MONEY = "decimal(18,2)"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def normalize_changes(changes: DataFrame) -> DataFrame:
    """Uniform envelope: ``create`` becomes ``insert`` and a missing image becomes an empty map."""
    return changes.select(
        "seq",
        "database",
        "table_name",
        F.when(F.col("op") == "create", F.lit("insert")).otherwise(F.col("op")).alias("type"),
        F.coalesce("before", empty_image()).alias("before"),
        F.coalesce("after", empty_image()).alias("after"),
        "ts_ms",
    )


def change_key(id_field: str = "id") -> Column:
    """The key of a change: the after image's id, or the before image's for deletes."""
    return F.when(F.col("op") == "delete", F.col("before")[id_field]).otherwise(F.col("after")[id_field])


def created_images(changes: DataFrame, table: str) -> DataFrame:
    """After images of a table's ``create`` changes, one per log position (replays collapse)."""
    d = changes.where((F.col("table_name") == table) & (F.col("op") == "create") & F.col("after").isNotNull())
    return d.select("seq", "ts_ms", "after").dropDuplicates(["seq"])


def text_long(image: str, field: str) -> Column:
    return F.col(image)[field].try_cast("long")


def text_money(image: str, field: str) -> Column:
    return F.col(image)[field].try_cast(MONEY)


def text_time(image: str, field: str) -> Column:
    return F.try_to_timestamp(F.col(image)[field], F.lit(TIME_FORMAT))


def change_feed(changes: DataFrame, startup: str = "initial") -> DataFrame:
    """The landed change feed from a startup point: ``initial`` (snapshot rows, then changes) or ``latest`` (changes only)."""
    if startup == "initial":
        return changes
    if startup == "latest":
        return changes.where(F.col("op") != "read")
    raise ValueError(f"unknown startup mode {startup}")
