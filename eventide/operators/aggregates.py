"""Aggregation recipes: salted two-stage aggregates, argument extremes, ordered collections, partition summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def agg_salted(df: DataFrame, keys: Sequence[str], value: str, salts: int = 16) -> DataFrame:
    """Sum and count per key in two stages, spreading a hot key over ``salts`` tasks first.

    Spark's partial aggregation already combines map-side; salting matters
    when the aggregate cannot combine (or when the final stage of one key is
    itself too large), so it is offered for sums and counts that can.
    """
    salt = F.floor(F.rand(17) * salts)
    first = df.groupBy(*keys, salt.alias("_salt")).agg(F.sum(value).alias("_s"), F.count(F.lit(1)).alias("_n"))
    return first.groupBy(*keys).agg(F.sum("_s").alias(f"sum_{value}"), F.sum("_n").alias("count"))


def integer_mean(value: Column) -> Column:
    """Mean truncated to an integer (``sum div count``), as integer-typed user aggregates compute it."""
    return (F.sum(value) / F.count(value)).cast("long")


def weighted_integer_mean(value: Column, weight: Column) -> Column:
    """``sum(value * weight) div sum(weight)``; NULL when the weights sum to zero."""
    return (F.sum(value * weight) / F.nullif(F.sum(weight), F.lit(0))).cast("long")


def arg_extreme(df: DataFrame, keys: Sequence[str], by: Sequence[str], keep: str = "min") -> DataFrame:
    """The whole row with the smallest (or largest) ``by`` per key, ties broken by the remaining columns."""
    rest = [c for c in df.columns if c not in keys and c not in by]
    s = F.struct(*[F.col(c) for c in by], *[F.col(c) for c in rest])
    agg = F.min(s) if keep == "min" else F.max(s)
    return df.groupBy(*keys).agg(agg.alias("_r")).select(*keys, "_r.*")


def collect_sorted(values: Column, distinct: bool = False) -> Column:
    """A stable collection: ``collect_list`` (or ``collect_set``) sorted ascending."""
    return F.sort_array(F.collect_set(values) if distinct else F.collect_list(values))


def string_agg(values: Column, sep: str = ",") -> Column:
    """Fold values into one delimited string in a stable (sorted) order."""
    return F.array_join(F.sort_array(F.collect_list(values.cast("string"))), sep)


def partition_summary(df: DataFrame, value: str) -> DataFrame:
    """Aggregate each partition on its own (``glom``-style), then combine: the per-partition maxima and their sum."""
    per = df.groupBy(F.spark_partition_id().alias("partition")).agg(F.max(value).alias("partition_max"))
    return per.agg(F.sum("partition_max").alias("sum_of_maxima"), F.count(F.lit(1)).alias("partitions"))


def percentiles(df: DataFrame, keys: Sequence[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Per key, the row count ``n`` and exact percentiles: the smallest value that at least that share of rows doesn't exceed.

    Equal values are counted before anything is ordered, so a task holds a key's
    distinct values, not its rows.  Null values are ignored; null keys are keys.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy(value))
    d = counts.select("*", upto.alias("_upto"), F.sum("_n").over(Window.partitionBy(*keys)).alias("_all"))
    found = [F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * percent, F.col(value))).alias(name) for name, percent in percents.items()]
    return d.groupBy(*keys).agg(F.sum("_n").alias("n"), *found)


def top_two(df: DataFrame, key: str, value: str) -> DataFrame:
    """Table aggregate: up to two ``(value, rank)`` rows per key, the true two largest values (negatives included)."""
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    return df.where(F.col(value).isNotNull()).withColumn("rank", F.row_number().over(w)).where("rank <= 2").select(key, value, "rank")


def observe_totals(df: DataFrame, name: str, *aggs: Column) -> DataFrame:
    """Attach named metrics computed while the plan runs (read them from the observation after an action)."""
    return df.observe(name, *aggs)
