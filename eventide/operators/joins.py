"""Join operators beyond the plain equi-join.

Equi-joins, semi, anti and outer joins are ``DataFrame.join`` itself; the
functions here cover the forms that need a recipe: time-bounded and as-of
joins, null-aware anti joins, symmetric differences, looked-up defaults,
positional pairing and per-key co-grouping.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordering import global_ordinal
from eventide.operators.sequences import keyed_running


def join_interval(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    left_time: str,
    right_time: str,
    lower_s: float,
    upper_s: float,
    how: str = "inner",
) -> DataFrame:
    """Rows with equal keys where ``right_time`` lies in ``[left_time + lower_s, left_time + upper_s]``.

    The key equality lets Spark shuffle (or broadcast) by key and sort-merge;
    the time range stays a residual condition.  On streams the same call,
    with watermarks on both sides, bounds the join state by event time.
    """
    cond = None
    for lc, rc in on:
        eq = left[lc] == right[rc]
        cond = eq if cond is None else cond & eq
    lo = left[left_time] + F.make_dt_interval(secs=F.lit(lower_s))
    hi = left[left_time] + F.make_dt_interval(secs=F.lit(upper_s))
    return left.join(right, cond & right[right_time].between(lo, hi), how)


def join_asof(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    value_cols: Sequence[str],
    block: Column,
    tie: str | None = None,
) -> DataFrame:
    """Each event with the latest version of its key at or before the event's time (nulls when none).

    Events and versions are unioned per key and ordered by time (versions
    first on ties); a running maximum of ``struct(time, tie, values)`` over the
    versions hands every event its as-of version.  ``block`` (for example the
    day of ``time``) splits a busy key's rows across tasks.
    """
    vcols = [time] + ([tie] if tie else []) + list(value_cols)
    vstruct = F.struct(*[F.col(c).alias(c) for c in vcols])
    ev = events.select("*", F.lit(1).alias("_kind"), F.lit(None).cast(versions.select(vstruct).schema[0].dataType).alias("_v"))
    ver = versions.select(F.col(key), F.col(time), F.lit(0).alias("_kind"), vstruct.alias("_v"))
    for c in events.columns:
        if c not in (key, time):
            ver = ver.withColumn(c, F.lit(None).cast(events.schema[c].dataType))
    both = ev.unionByName(ver)
    d = keyed_running(both, [key], [time, "_kind"], "_v", "_asof", "max", block)
    out = d.where(F.col("_kind") == 1)
    return out.select(*events.columns, *[F.col(f"_asof.{c}").alias(c) for c in value_cols if c not in events.columns])


def anti_join_null_aware(left: DataFrame, right: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """SQL ``NOT IN`` semantics: all rows if the right side is empty, none if it holds a NULL, and else no NULL left keys."""
    if right.isEmpty():
        return left
    has_null = right.where(F.col(right_col).isNull()).limit(1).count() > 0
    if has_null:
        return left.limit(0)
    return left.where(F.col(left_col).isNotNull()).join(right, left[left_col] == right[right_col], "left_anti")


def symmetric_difference(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of either side with no partner on the other (a full join keeping one-sided rows)."""
    l = left.withColumn("_in_left", F.lit(True))
    r = right.withColumn("_in_right", F.lit(True))
    j = l.join(r, list(on), "full")
    return j.where(F.col("_in_left").isNull() | F.col("_in_right").isNull()).drop("_in_left", "_in_right")


def lookup_with_default(facts: DataFrame, dim: DataFrame, on: str, value: str, default, broadcast_rows: int | None = None) -> DataFrame:
    """Left join a lookup table, filling misses with ``default``.

    With ``broadcast_rows`` the lookup is broadcast only after its row count is
    checked against that bound; otherwise Spark's adaptive planner chooses the
    join from the measured size.
    """
    side = dim.select(on, value)
    if broadcast_rows is not None and side.limit(broadcast_rows + 1).count() <= broadcast_rows:
        side = F.broadcast(side)
    out = facts.join(side, on, "left")
    return out.withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def zip_rows(left: DataFrame, right: DataFrame, left_order: Sequence[Column], right_order: Sequence[Column]) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` in the given orders."""
    a = global_ordinal(left, list(left_order), "_zip")
    b = global_ordinal(right, list(right_order), "_zip")
    return a.join(b, "_zip").drop("_zip")


def join_window(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, size_s: int, how: str = "inner"
) -> DataFrame:
    """Join rows with the same key that fall into the same tumbling window of ``size_s``."""
    lw = left.withColumn("_win", F.floor(F.unix_micros(left_time) / (size_s * 1_000_000)))
    rw = right.withColumn("_win", F.floor(F.unix_micros(right_time) / (size_s * 1_000_000)))
    return lw.join(rw, [key, "_win"], how).drop("_win")


def cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    fn: Callable,
    schema: str,
) -> DataFrame:
    """Per key, call ``fn(left_rows, right_rows)`` on the pandas frames of both sides (either may be empty)."""
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(fn, schema)
