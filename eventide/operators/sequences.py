"""Per-key ordered operators (lag, lead, running aggregates) that tolerate hot keys.

``Window.partitionBy(key).orderBy(ts)`` sorts all rows of a key in one task,
so a key holding a third of the data would stall the job.  These operators
split each key's rows into ordered blocks (for example the hour of the event
time), work inside ``(key, block)`` partitions, and carry what crosses a block
boundary (the last rows, or the running aggregate) through a small per-block
table.  The block expression must not decrease along the order.  Orders are
ascending with nulls last; a null key is a key like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join on ``on`` where null keys match each other (null is a key value like any other)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        eq = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = eq if cond is None else cond & eq
    return left.join(r, cond, "left").drop(*[f"_r_{c}" for c in on])


def _forward(cols: Sequence[Column]) -> list[Column]:
    # Ascending with nulls last, the SQL default order.
    return [c.asc_nulls_last() for c in cols]


def _backward(cols: Sequence[Column]) -> list[Column]:
    return [c.desc_nulls_first() for c in cols]


def keyed_lags(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    cols: Sequence[str],
    n: int,
    block: Column,
    lead: bool = False,
    prefix: str = "prev",
) -> DataFrame:
    """Add ``{prefix}{k}_{col}`` for k = 1..n: the value k rows before (or after, with ``lead``) in the key's order.

    ``order`` columns sort ascending with nulls last and must make the order
    total within a key.
    """
    order_cols = _cols(order)
    walk, back = (_backward, _forward) if lead else (_forward, _backward)
    d = df.withColumn("_blk", block)
    in_block = Window.partitionBy(*keys, "_blk").orderBy(*walk(order_cols))
    d = d.withColumn("_idx", F.row_number().over(in_block))
    tails = (
        d.withColumn("_ridx", F.row_number().over(Window.partitionBy(*keys, "_blk").orderBy(*back(order_cols))))
        .where(F.col("_ridx") <= n)
        .groupBy(*keys, "_blk")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("_ridx"), *[F.col(c) for c in cols])), asc=False).alias("_tail"))
    )
    between = Window.partitionBy(*keys).orderBy(*walk([F.col("_blk")])).rowsBetween(-n, -1)
    carried = F.flatten(F.collect_list("_tail").over(between))
    tails = tails.select(*keys, "_blk", carried.alias("_prior"))
    tails = tails.select(
        *keys, "_blk", F.slice("_prior", F.greatest(F.size("_prior") - n + 1, F.lit(1)), n).alias("_prior")
    )
    d = _null_safe_join(d, tails, [*keys, "_blk"])
    for k in range(1, n + 1):
        for c in cols:
            from_prior = F.try_element_at("_prior", F.lit(-1) * (F.lit(k) - F.col("_idx") + 1))
            d = d.withColumn(
                f"{prefix}{k}_{c}",
                F.when(F.col("_idx") > k, F.lag(c, k).over(in_block)).otherwise(from_prior.getField(c)),
            )
    return d.drop("_blk", "_idx", "_prior")


def keyed_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: str | Column,
    out: str,
    agg: str,
    block: Column,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out`` = running ``agg`` (``max``, ``min``, ``sum`` or ``count``) of ``value`` in the key's order."""
    fn = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count}[agg]
    merge = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.sum}[agg]
    value_col = F.col(value) if isinstance(value, str) else value
    d = df.withColumn("_rv", value_col).withColumn("_blk", block)
    per_block = d.groupBy(*keys, "_blk").agg(fn("_rv").alias("_bt"))
    earlier = Window.partitionBy(*keys).orderBy(F.col("_blk").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(*keys, "_blk", merge("_bt").over(earlier).alias("_before"))
    d = _null_safe_join(d, per_block, [*keys, "_blk"])
    within = Window.partitionBy(*keys, "_blk").orderBy(*_forward(_cols(order))).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    running = fn("_rv").over(within)
    if agg in ("max", "min"):
        combined = (F.greatest if agg == "max" else F.least)(F.col("_before"), running)
    else:
        combined = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(running, F.lit(0))
    return d.withColumn(out, combined).drop("_rv", "_blk", "_before")


def day_block(ts: str | Column) -> Column:
    """Block of a key's rows by UTC day of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(col) / 86400)


def hour_block(ts: str | Column) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(col) / 3600)
