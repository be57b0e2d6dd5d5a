"""Reshaping operators: flatten nested records, align parallel lists, key-value text, routing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_nested(df: DataFrame, sep: str = ".") -> DataFrame:
    """Flatten nested structs into top-level columns named by their path; arrays and maps stay leaves.

    The projection is derived from the schema on the driver (no data is
    read), so Spark still prunes unused nested fields from the scan.
    """
    cols: list[Column] = []

    def walk(dtype: T.DataType, path: list[str]) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f.dataType, path + [f.name])
        else:
            ref = F.col(".".join(f"`{p}`" for p in path))
            cols.append(ref.alias(sep.join(path)))

    for field in df.schema.fields:
        walk(field.dataType, [field.name])
    return df.select(*cols)


def explode_aligned(df: DataFrame, lists: Sequence[str], names: Sequence[str] | None = None, position: str | None = None) -> DataFrame:
    """One row per position of several parallel arrays (zipped by index, never a cross product)."""
    names = list(names or lists)
    zipped = F.arrays_zip(*[F.col(c).alias(n) for c, n in zip(lists, names)])
    keep = [c for c in df.columns if c not in lists]
    if position:
        return df.select(*keep, F.posexplode(zipped).alias(position, "_z")).select(
            *keep, (F.col(position) + 1).alias(position), *[F.col(f"_z.{n}").alias(n) for n in names]
        )
    return df.select(*keep, F.inline(zipped))


def kv_to_map(text: Column, pair_sep: str = ";", kv_sep: str = "=") -> Column:
    """``k=v;k=v`` text to a map column."""
    return F.str_to_map(text, F.lit(pair_sep), F.lit(kv_sep))


def map_to_kv(m: Column, pair_sep: str = ";", kv_sep: str = "=") -> Column:
    """A map column back to ``k=v;k=v`` text, keys sorted for a stable form."""
    entries = F.array_sort(F.map_entries(m))
    return F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit(kv_sep), e["value"])), pair_sep)


def split_stream(df: DataFrame, route: Column, routes: Sequence[str]) -> dict[str, DataFrame]:
    """Name each row's output with ``route`` and return one filtered DataFrame per route name."""
    tagged = df.withColumn("_route", route)
    return {r: tagged.where(F.col("_route") == r).drop("_route") for r in routes}


def project_range(df: DataFrame, ranges: Sequence[tuple[int, int]] = (), exclude: Sequence[tuple[int, int]] = ()) -> DataFrame:
    """Select (or omit) columns by 1-based inclusive position ranges."""
    cols = df.columns
    keep = set(range(1, len(cols) + 1)) if not ranges else {i for a, b in ranges for i in range(a, b + 1)}
    drop = {i for a, b in exclude for i in range(a, b + 1)}
    return df.select(*[cols[i - 1] for i in sorted(keep - drop) if 1 <= i <= len(cols)])


def similar_to(col: Column, pattern: str) -> Column:
    """SQL ``SIMILAR TO``: the SQL pattern (``%``, ``_``, regex alternation and classes) must match the whole text."""
    regex = pattern.replace(".", r"\.").replace("%", ".*").replace("_", ".")
    return col.rlike(f"^(?:{regex})$")


def map_partitions(df: DataFrame, fn, schema: str) -> DataFrame:
    """Run ``fn(partition_index, batches)`` once per partition over pandas batches (setup and teardown inside ``fn``)."""

    def run(batches):
        from pyspark import TaskContext

        yield from fn(TaskContext.get().partitionId(), batches)

    return df.mapInPandas(run, schema)
