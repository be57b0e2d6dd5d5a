"""Row-pattern matching per key (MATCH_RECOGNIZE-style) and ordered event sequences.

Spark shuffles each key's rows to one task and sorts them, and the matcher walks
them in order.  Steps are plain Python values, so a
pattern is declared next to the job that uses it.

Quantified steps are deterministic, as in streaming pattern engines: a greedy
step keeps a row whenever its condition holds; a reluctant step hands the row
to the next step as soon as that step accepts it.  Conditions see the rows
already mapped to each step plus the candidate row, so aggregates such as
``sum(A.price)`` include the current row.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.groups import replay_groups

# The matchers below run inside Python workers; ship this module's code with
# each task so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Step:
    """One pattern variable: a condition and a quantifier ``{min_rows, max_rows}``."""

    name: str
    condition: Callable[[dict, "Match"], bool] | None = None
    min_rows: int = 1
    max_rows: int | None = 1
    greedy: bool = True


class Match:
    """Rows mapped to each step so far (a candidate row may be appended for a test)."""

    def __init__(self, steps: Sequence[Step]):
        self.assigned: dict[str, list[dict]] = {s.name: [] for s in steps}
        self.order: list[tuple[str, dict]] = []

    def rows(self, step: str | None = None) -> list[dict]:
        if step is None:
            return [r for _, r in self.order]
        return self.assigned[step]

    def first(self, step: str | None = None) -> dict | None:
        rows = self.rows(step)
        return rows[0] if rows else None

    def last(self, step: str | None = None) -> dict | None:
        rows = self.rows(step)
        return rows[-1] if rows else None

    def add(self, step: str, row: dict) -> None:
        self.assigned[step].append(row)
        self.order.append((step, row))

    def pop(self) -> None:
        step, _ = self.order.pop()
        self.assigned[step].pop()


def _accepts(step: Step, row: dict, m: Match) -> bool:
    if step.condition is None:
        return True
    m.add(step.name, row)
    try:
        return bool(step.condition(row, m))
    finally:
        m.pop()


def _match_from(rows: list[dict], start: int, steps: Sequence[Step], ts: str, within) -> tuple[Match, list[int]] | None:
    """Try one match starting at ``start``; returns the match and the row indices mapped to each step."""
    m = Match(steps)
    s, count = 0, 0
    taken: list[tuple[str, int]] = []
    i = start
    while i < len(rows):
        row = rows[i]
        if within is not None and taken and row[ts] - rows[start][ts] > within:
            return None
        step = steps[s]
        can_loop = step.max_rows is None or count < step.max_rows
        here = can_loop and _accepts(step, row, m)
        placed = False
        if here and (step.greedy or count < step.min_rows):
            m.add(step.name, row)
            taken.append((step.name, i))
            count += 1
            placed = True
        else:
            # Try to hand the row to a later step (skipping optional ones).
            t, cnt = s, count
            while cnt >= steps[t].min_rows and t + 1 < len(steps):
                nxt = steps[t + 1]
                if _accepts(nxt, row, m):
                    m.add(nxt.name, row)
                    taken.append((nxt.name, i))
                    s, count, placed = t + 1, 1, True
                    break
                if nxt.min_rows > 0:
                    break
                t, cnt = t + 1, 0
            if not placed and here:
                m.add(step.name, row)
                taken.append((step.name, i))
                count += 1
                placed = True
        if not placed:
            return None
        last = steps[-1]
        if s == len(steps) - 1 and count >= last.min_rows and (not last.greedy or last.max_rows == count):
            return m, taken
        i += 1
    return None


def _join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Join on ``on`` with null keys matching each other; the result keeps the left side's key columns."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        eq = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = eq if cond is None else cond & eq
    joined = left.join(r, cond, how)
    return joined if how in ("left_anti", "left_semi") else joined.drop(*[f"_r_{c}" for c in on])


def _next_start(i: int, taken: list[tuple[str, int]], skip: str) -> int:
    if skip == "past_last_row":
        return taken[-1][1] + 1
    if skip == "to_next_row":
        return i + 1
    mode, name = skip.split(":", 1)
    idx = [j for n, j in taken if n == name]
    if not idx:
        raise ValueError(f"no row mapped to {name} to resume from")
    nxt = idx[-1] if mode == "to_last" else idx[0]
    return nxt if nxt > i else i + 1


def _scan(rows: list[dict], steps, ts, within, skip, begin: int, stop: int, measures, keys):
    """Matches starting in ``rows[begin:stop]`` along the skip chain; returns them and the resume index."""
    out = []
    i = begin
    while i < stop:
        found = _match_from(rows, i, steps, ts, within)
        if found is None:
            i += 1
            continue
        m, taken = found
        out.append({**{k: rows[i][k] for k in keys}, **measures(m)})
        i = _next_start(i, taken, skip)
    return out, i


# Correction passes for skip chains that cross block boundaries before the
# keys still affected are matched whole.
CHAIN_PASSES = 3


def match_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    steps: Sequence[Step],
    measures: Callable[[Match], dict],
    schema: str,
    skip: str = "past_last_row",
    within: float | None = None,
    block: float | None = None,
) -> DataFrame:
    """One row per match of ``steps`` within each key, in ``order``.

    ``skip`` is ``past_last_row``, ``to_next_row``, ``to_last:STEP`` or
    ``to_first:STEP``.  ``within`` bounds the distance in the first order column
    between a match's first and last row (inclusive).  ``measures`` maps a match
    to the output columns (besides the keys) declared in ``schema``.

    With ``within`` each key's rows are cut into time blocks of ``block``
    (default ten times ``within``) and the first ``within`` of every block is
    copied to the block before, so matches starting in a block are found in
    one task whatever the key's size.  Where a skip chain runs across a block
    boundary (a match ending in the next block), only the affected blocks are
    matched again from their corrected entry row, until no entry changes.
    Without ``within`` a key's rows are matched in one task.
    """
    if skip == f"to_first:{steps[0].name}":
        raise ValueError("skipping to the first row of the first step would repeat the same match forever")
    ts = order[0]
    out_cols = [f.strip().split()[0] for f in schema.split(",")]

    if within is None:
        def run_key(rows: list[dict]) -> list[dict]:
            return _scan(rows, steps, ts, within, skip, 0, len(rows), measures, keys)[0]

        return replay_groups(df, keys, order, run_key, schema)

    span = max(block or 10 * within, within)
    order_types = dict(df.dtypes)
    entry_type = f"struct<{', '.join(f'{c}: {order_types[c]}' for c in order)}>"
    result_schema = f"{schema}, _kind string, _block long, _exit {entry_type}"

    def run_block(rows: list[dict]) -> list[dict]:
        blk = rows[0]["_block"]
        entry = rows[0]["_entry"]
        begin = 0
        if isinstance(entry, dict):
            target = tuple(entry[c] for c in order)
            # The entry is the last row the previous block's chain consumed.
            while begin < len(rows) and tuple(rows[begin][c] for c in order) <= target:
                begin += 1
        stop = sum(1 for r in rows if r["_owned"])
        found, resume = _scan(rows, steps, ts, within, skip, begin, stop, measures, keys)
        out = [{**f, "_kind": "match", "_block": blk, "_exit": None} for f in found]
        exit_row = rows[resume - 1] if resume > stop else None
        out.append(
            {**{k: rows[0][k] for k in keys}, **{c: None for c in out_cols if c not in keys},
             "_kind": "exit", "_block": blk, "_exit": None if exit_row is None else {c: exit_row[c] for c in order}}
        )
        return out

    timed = df.where(F.col(ts).isNotNull())
    own = F.floor(F.col(ts) / span)
    copies = F.when(
        F.col(ts) - own * span <= within,
        F.array(F.struct(own.alias("b"), F.lit(True).alias("o")), F.struct((own - 1).alias("b"), F.lit(False).alias("o"))),
    ).otherwise(F.array(F.struct(own.alias("b"), F.lit(True).alias("o"))))
    spread = timed.select("*", F.inline(copies)).withColumnRenamed("b", "_block").withColumnRenamed("o", "_owned")
    group = [*keys, "_block"]

    def match_blocks(entries: DataFrame | None) -> DataFrame:
        if entries is None:
            d = spread.withColumn("_entry", F.lit(None).cast(entry_type))
        else:
            d = _join_null_safe(spread, entries, group, "inner")
        return replay_groups(d, group, order, run_block, result_schema)

    def match_whole_keys(key_rows: DataFrame) -> DataFrame:
        def run_key(rows: list[dict]) -> list[dict]:
            found, _ = _scan(rows, steps, ts, within, skip, 0, len(rows), measures, keys)
            return [{**f, "_kind": "match", "_block": 0, "_exit": None} for f in found]

        return replay_groups(key_rows, keys, order, run_key, result_schema)

    result = match_blocks(None).checkpoint()
    current = None
    for _ in range(CHAIN_PASSES + 1):
        # The entry row each block needs is where the chain of the block before it stopped.
        blocks = result.where(F.col("_kind") == "exit").select(*group)
        desired = result.where(F.col("_kind") == "exit").select(
            *keys, (F.col("_block") + 1).alias("_block"), F.col("_exit").alias("_entry")
        )
        desired = _join_null_safe(desired, blocks, group, "inner")
        if current is None:
            changed = desired.where(F.col("_entry").isNotNull())
        else:
            was = current.withColumnRenamed("_entry", "_was")
            both = _join_null_safe(desired, was, group, "left")
            changed = both.where(
                ~F.col("_entry").eqNullSafe(F.col("_was")) & (F.col("_entry").isNotNull() | F.col("_was").isNotNull())
            ).drop("_was")
        changed = changed.checkpoint()
        if changed.limit(1).count() == 0:
            return result.where(F.col("_kind") == "match").select(*out_cols)
        if _ == CHAIN_PASSES:
            break
        redo = match_blocks(changed)
        keep = _join_null_safe(result, changed.select(*group), group, "left_anti")
        result = keep.unionByName(redo).checkpoint()
        kept = None if current is None else _join_null_safe(current, changed.select(*group), group, "left_anti")
        fresh = changed.where(F.col("_entry").isNotNull())
        current = (fresh if kept is None else kept.unionByName(fresh)).checkpoint()
    # Chains still moving after the correction passes: match those keys whole (exact, rare).
    unsettled = changed.select(*keys).distinct()
    settled = _join_null_safe(result, unsettled, keys, "left_anti")
    whole = match_whole_keys(_join_null_safe(timed, unsettled, keys, "left_semi"))
    result = settled.unionByName(whole)
    return result.where(F.col("_kind") == "match").select(*out_cols)


@dataclass(frozen=True)
class SeqStep:
    """A step of an ordered sequence: its condition, contiguity and repetition."""

    name: str
    condition: Callable[[dict], bool]
    contiguity: str = "followed_by"  # or "next" (strict)
    times: int = 1


def pattern_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    steps: Sequence[SeqStep],
    within: float,
    id_col: str,
    block: float | None = None,
) -> DataFrame:
    """Complete sequences and timed-out partial sequences per key.

    Every row that satisfies the first step starts a sequence.  ``next`` steps
    must match the immediately following row (otherwise the sequence is
    dropped); ``followed_by`` steps skip rows that do not match.  A sequence
    not complete within ``within`` of its first row (or by the end of input)
    is reported as ``timeout`` with the rows matched so far.

    A sequence only looks ``within`` ahead of its start, so each key's rows are
    cut into time blocks of ``block`` (at least ``within``; default ten times
    it) and the first ``within`` of every block is copied to the block before.
    Each (key, block) is matched on its own, starting sequences only at the
    rows it owns, so a key with a huge share of the rows spreads over many
    tasks and the result is unchanged.
    """
    ts = order[0]
    span = max(block or 10 * within, within)
    plan = [s for s in steps for _ in range(s.times)]

    def run(rows: list[dict]) -> list[dict]:
        out = []
        for i, first in enumerate(rows):
            if not first["_owned"] or not plan[0].condition(first):
                continue
            got = [i]
            j = i + 1
            k = 1
            status = None
            while k < len(plan):
                if j >= len(rows):
                    status = "timeout"
                    break
                row = rows[j]
                if row[ts] - first[ts] > within:
                    status = "timeout"
                    break
                if plan[k].condition(row):
                    got.append(j)
                    k += 1
                elif plan[k].contiguity == "next":
                    status = "broken"
                    break
                j += 1
            if status is None:
                status = "match"
            if status == "broken":
                continue
            matched = [rows[x] for x in got]
            out.append(
                {
                    **{c: first[c] for c in keys},
                    "kind": status,
                    "start_ts": first[ts],
                    "end_ts": matched[-1][ts] if status == "match" else first[ts] + within,
                    "steps_matched": len(got),
                    "ids": [int(r[id_col]) for r in matched],
                }
            )
        return out

    key_types = ", ".join(f"{k} {dict(df.dtypes)[k]}" for k in keys)
    schema = f"{key_types}, kind string, start_ts double, end_ts double, steps_matched int, ids array<bigint>"
    timed = df.where(F.col(ts).isNotNull())
    own = F.floor(F.col(ts) / span)
    # Rows in the first ``within`` of a block are also needed by the block before.
    copies = F.when(F.col(ts) - own * span <= within, F.array(F.struct(own.alias("b"), F.lit(True).alias("o")), F.struct((own - 1).alias("b"), F.lit(False).alias("o")))).otherwise(
        F.array(F.struct(own.alias("b"), F.lit(True).alias("o")))
    )
    spread = timed.select("*", F.inline(copies)).withColumnRenamed("b", "_block").withColumnRenamed("o", "_owned")
    return replay_groups(spread, [*keys, "_block"], order, run, schema)
