"""Event-time window operators.

Sliding windows with a fine slide (an hour every five seconds puts each row in
720 windows) are computed from panes: rows are first counted per key and
slide-sized pane, which Spark pre-aggregates map-side, and only the pane counts
are fanned out to the windows that cover them.  The fan-out is therefore bounded
by distinct (key, pane) pairs, not by rows, and a hot key costs no more than a
cold one after the partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def _micros(seconds: int | float) -> int:
    return int(round(seconds * MICROS))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def micros_to_ts(col: Column) -> Column:
    return F.timestamp_micros(col)


def pane_index(ts: str | Column, slide_s: int | float, offset_s: int | float = 0) -> Column:
    """Index of the slide-sized pane holding ``ts`` (panes aligned to the epoch plus offset)."""
    return F.floor((epoch_micros(ts) - _micros(offset_s)) / _micros(slide_s))


def pane_counts(df: DataFrame, ts: str, keys: Sequence[str], slide_s: int | float, first_window: Column | None = None) -> DataFrame:
    """Rows per key, slide-sized pane and first counted window (combined map-side): ``_pane``, ``_first``, ``_n``."""
    d = df.select(*keys, pane_index(ts, slide_s).alias("_pane"), (first_window if first_window is not None else F.lit(1)).alias("_first"))
    return d.groupBy(*keys, "_pane", "_first").agg(F.count(F.lit(1)).alias("_n"))


def fan_out(panes: DataFrame, keys: Sequence[str], size_s: int | float, slide_s: int | float, out: str = "n", value: str = "_n") -> DataFrame:
    """Sum pane values into the sliding windows covering each pane: ``window_end``, keys, ``out``."""
    size_us, slide_us = _micros(size_s), _micros(slide_s)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    per_row = size_us // slide_us
    # The pane counts are small, so adaptive execution would pack them into a
    # few tasks, and the fan-out below would then run there.  A fixed hash
    # partitioning on the keys keeps the fan-out spread over the cluster and
    # already satisfies the per-window aggregation, so it adds no shuffle.
    parts = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    panes = panes.repartition(parts, *keys) if keys else panes.repartition(parts, "_pane")
    # Window j (1..per_row) of a row in pane p ends at (p + j) * slide.
    fanned = panes.where(F.col("_first") <= per_row).select(
        *keys, F.col(value).alias("_v"), F.explode(F.sequence(F.col("_pane") + F.col("_first"), F.col("_pane") + per_row)).alias("_end_pane")
    )
    out_df = fanned.groupBy(*keys, "_end_pane").agg(F.sum("_v").alias(out))
    return out_df.select(micros_to_ts(F.col("_end_pane") * slide_us).alias("window_end"), *keys, out)


def window_counts(
    df: DataFrame,
    ts: str,
    keys: Sequence[str],
    size_s: int | float,
    slide_s: int | float,
    out: str = "n",
    first_window: Column | None = None,
) -> DataFrame:
    """Row counts per key and sliding window ``[end - size, end)``.

    Returns ``window_end`` (timestamp), the keys and ``out``.  Windows are
    aligned to the epoch.  ``first_window`` optionally gives, per row, the index
    (1-based, oldest first) of the first of its windows the row may count in;
    windows before it are skipped (used for allowed lateness).
    """
    return fan_out(pane_counts(df, ts, keys, slide_s, first_window), keys, size_s, slide_s, out)


def tumbling_start(ts: str | Column, size_s: int | float, offset_s: int | float = 0) -> Column:
    """Start of the tumbling window of ``ts`` as a timestamp."""
    size_us = _micros(size_s)
    return micros_to_ts(pane_index(ts, size_s, offset_s) * size_us + _micros(offset_s))


def top_n(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    ties: bool = False,
) -> DataFrame:
    """Keep the first ``n`` rows per partition in ``order``.

    ``ties=False`` numbers rows 1, 2, 3 (the order must be total for a stable
    answer); ``ties=True`` gives tied rows one rank (1, 1, 3) and keeps every
    row ranked ``<= n``.  Spark plans the filter as a per-partition group limit
    before the shuffle, so only candidates travel.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w).cast("int")).where(F.col(rank_col) <= n)


def global_top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``n``: each partition keeps its own top ``n`` before one small final sort."""
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def cumulating_steps(day_start: Column, step_s: int, steps: int) -> Column:
    """Array of the step ends ``day_start + k * step`` for k = 1..steps."""
    return F.transform(F.sequence(F.lit(1), F.lit(steps)), lambda k: day_start + F.make_dt_interval(secs=k * step_s))


def trailing_sums(df: DataFrame, keys: Sequence[str], second: str, span_s: int, sums: dict[str, Column]) -> DataFrame:
    """Add sums over the key's rows of the last ``span_s`` seconds, the row's own second and both bounds included.

    Rows are summed up per key and second first, whatever their number.  A busy
    key is then split into blocks of ``span_s``, each with the seconds of the
    block before, so a task's sort is bounded by two blocks' seconds.  Rows with
    a null key or second get null sums.
    """
    at = [*keys, second]
    seconds = df.groupBy(*at).agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    own = F.floor(F.col(second) / span_s)
    copies = seconds.select("*", own.alias("_own"), F.explode(F.array(own, own + 1)).alias("_block"))
    frame = Window.partitionBy(*keys, "_block").orderBy(second).rangeBetween(-span_s, 0)
    totals = copies.select(*at, "_own", "_block", *[F.sum(name).over(frame).alias(name) for name in sums])
    return df.join(totals.where("_own = _block").drop("_own", "_block"), at, "left")


def rank_in_group(df: DataFrame, group: Sequence[str], value: str, out: str = "rank") -> DataFrame:
    """Rank rows within ``group`` by ``value``, largest first; ties share a rank and leave a gap after it.

    Rows are counted per value, and only those counts are ordered, so a large
    group is not sorted in one task.  Rows with a null group or value are left out.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    larger = Window.partitionBy(*group).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn(out, (F.coalesce(F.sum("_n").over(larger), F.lit(0)) + 1).cast("int")).drop("_n")
    return df.join(ranks, [*group, value])


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_s: int | float,
    out: str = "session_start",
    order: Sequence[str] = (),
) -> DataFrame:
    """Tag each row with the start of its inactivity session.

    A new session starts when the gap to the key's previous row is at least
    ``gap_s``.  Rows are shuffled once, by key and day, and sessionized inside
    each day; a small per-day summary (first and last time, latest session
    start) carries sessions across midnight, so a very active key is spread
    over as many tasks as it has days.
    """
    gap = _micros(gap_s)
    us = epoch_micros(ts)
    d = df.withColumn("_blk", F.floor(F.unix_seconds(F.col(ts)) / 86400))
    w_in = Window.partitionBy(*keys, "_blk").orderBy(F.col(ts).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in order])
    d = d.withColumn("_prev", F.lag(F.col(ts)).over(w_in))
    inner_new = F.col("_prev").isNotNull() & (us - epoch_micros("_prev") >= gap)
    summary = d.groupBy(*keys, "_blk").agg(
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.max(F.when(inner_new, F.col(ts))).alias("_inner_start"),
    )
    w_blocks = Window.partitionBy(*keys).orderBy(F.col("_blk").asc_nulls_last())
    prev_last = F.lag("_last").over(w_blocks)
    first_new = prev_last.isNull() | (epoch_micros("_first") - epoch_micros(prev_last) >= gap)
    summary = summary.select(*keys, "_blk", first_new.alias("_first_new"), "_first", "_inner_start")
    block_start = F.greatest(F.col("_inner_start"), F.when(F.col("_first_new"), F.col("_first")))
    summary = summary.select(
        *keys, "_blk", "_first_new",
        F.max(block_start).over(w_blocks.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    renamed = summary.select(*[F.col(k).alias(f"_s_{k}") for k in [*keys, "_blk"]], "_first_new", "_carry")
    cond = None
    for k in [*keys, "_blk"]:
        eq = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
        cond = eq if cond is None else cond & eq
    d = d.join(renamed, cond, "left").drop(*[f"_s_{k}" for k in [*keys, "_blk"]])
    new = F.when(F.col("_prev").isNull(), F.col("_first_new")).otherwise(inner_new)
    start = F.max(F.when(new, F.col(ts))).over(w_in.rowsBetween(Window.unboundedPreceding, 0))
    d = d.withColumn(out, F.greatest(F.col("_carry"), start))
    return d.drop("_blk", "_prev", "_first_new", "_carry")
