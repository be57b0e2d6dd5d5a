"""Arrival-order operators computed without funnelling the table through one task.

Watermark-style semantics ("the largest event time among earlier rows") are a
prefix maximum over the stored order.  A plain ``Window.orderBy`` would put the
whole table in one partition; instead the table is cut into fixed chunks of
stored rows, each chunk's maximum is computed in parallel, the small table of
chunk maxima gets its own prefix maximum, and each row finishes the prefix
inside its chunk.  Work per task stays bounded by the chunk size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Stored rows per chunk.  The chunk table has one row per chunk, so even a
# trillion-row log gives about a million chunk rows.
DEFAULT_CHUNK_ROWS = 1 << 20


def _prefix(df, value, out, inclusive, file_col, row_col, chunk_rows, agg, combine):
    value_col = F.col(value) if isinstance(value, str) else value
    d = df.withColumn("_px_value", value_col).withColumn("_px_chunk", F.floor(F.col(row_col) / chunk_rows))
    chunks = d.groupBy(file_col, "_px_chunk").agg(agg("_px_value").alias("_px_chunk_total"))
    before = Window.orderBy(file_col, "_px_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(file_col, "_px_chunk", agg("_px_chunk_total").over(before).alias("_px_before"))
    d = d.join(chunks, [file_col, "_px_chunk"], "left")
    within = Window.partitionBy(file_col, "_px_chunk").orderBy(row_col).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    d = d.withColumn(out, combine(F.col("_px_before"), agg("_px_value").over(within)))
    return d.drop("_px_value", "_px_chunk", "_px_before")


def prefix_max(
    df: DataFrame,
    value: str | Column,
    out: str,
    inclusive: bool = False,
    file_col: str = "pos_file",
    row_col: str = "pos_row",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over earlier rows in stored order.

    With ``inclusive`` the current row counts too.  Nulls are ignored; the
    result is null while no non-null value has been seen.
    """
    return _prefix(df, value, out, inclusive, file_col, row_col, chunk_rows, F.max, F.greatest)


def prefix_sum(
    df: DataFrame,
    value: str | Column,
    out: str,
    inclusive: bool = True,
    file_col: str = "pos_file",
    row_col: str = "pos_row",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``out`` = running sum of ``value`` in stored order (0 before any row).

    Summing an indicator numbers the rows of a subset 1, 2, ... in stored order.
    """
    def combine(before, within):
        return F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))

    return _prefix(df, value, out, inclusive, file_col, row_col, chunk_rows, F.sum, combine)


def global_ordinal(df: DataFrame, order: list[Column | str], out: str = "ordinal", total: str | None = None) -> DataFrame:
    """Number rows 1..N in a total order without a single-partition window.

    The table is range-partitioned on the order and each partition numbers its
    rows; that copy is checkpointed, as another range partitioning could draw
    other boundaries.  A small table of its partition counts supplies offsets.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1
    ranged = ranged.withColumns({"_go_part": F.spark_partition_id(), "_go_local": in_partition}).checkpoint()
    counts = ranged.groupBy("_go_part").agg(F.count(F.lit(1)).alias("_go_n"))
    offsets = counts.select(
        "_go_part",
        F.coalesce(
            F.sum("_go_n").over(Window.orderBy("_go_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_go_offset"),
        F.sum("_go_n").over(Window.partitionBy(F.lit(0))).alias("_go_total"),
    )
    out_df = ranged.join(offsets, "_go_part").withColumn(out, F.col("_go_offset") + F.col("_go_local"))
    if total:
        out_df = out_df.withColumn(total, F.col("_go_total"))
    return out_df.drop("_go_part", "_go_local", "_go_offset", "_go_total")
