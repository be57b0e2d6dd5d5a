"""Column functions with semantics that differ from Spark's defaults.

Most scalar functions are Spark's own (``pyspark.sql.functions``); these wrap
the cases where the jobs need another convention: NULL-propagating greatest
and least, 0 for the length of NULL, Java-style splits that drop trailing
empty tokens, one-based and zero-based element access, century arithmetic and
unit ceilings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def greatest_strict(*cols: Column) -> Column:
    """GREATEST that is NULL when any argument is NULL (Spark's skips NULLs)."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.greatest(*cols))


def least_strict(*cols: Column) -> Column:
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.least(*cols))


def length_or_zero(col: Column) -> Column:
    """String length with 0 for NULL."""
    return F.coalesce(F.length(col), F.lit(0))


def with_prefix(col: Column, prefix: str = "Name:") -> Column:
    return F.concat(F.lit(prefix), col)


def split_dropping_trailing(col: Column, sep: str) -> Column:
    """Split on a regex and drop trailing empty tokens, as Java's ``String.split`` does."""
    parts = F.split(col, sep)
    rev = F.reverse(parts)
    keep_from = F.array_position(F.transform(rev, lambda t: t != ""), True)
    return F.when(keep_from == 0, F.array().cast("array<string>")).otherwise(
        F.reverse(F.slice(rev, F.greatest(keep_from, F.lit(1)).cast("int"), F.size(rev)))
    )


def split_pairs(col: Column, record_sep: str, field_sep: str = ",") -> Column:
    """Records split on ``record_sep``, each into a ``(word1, word2)`` struct on ``field_sep``."""
    return F.transform(
        F.split(col, record_sep),
        lambda r: F.struct(F.get(F.split(r, field_sep), 0).alias("word1"), F.get(F.split(r, field_sep), 1).alias("word2")),
    )


def element_one_based(arr: Column, index: int | Column) -> Column:
    """Array element counting from 1 (NULL when out of range)."""
    return F.try_element_at(arr, index if isinstance(index, Column) else F.lit(index))


def element_zero_based(arr: Column, index: int | Column) -> Column:
    """Array element counting from 0 (NULL when out of range)."""
    return F.get(arr, index if isinstance(index, Column) else F.lit(index))


def century(ts: Column) -> Column:
    return F.ceil(F.year(ts) / 100).cast("int")


def decade(ts: Column) -> Column:
    return F.floor(F.year(ts) / 10).cast("int")


def millennium(ts: Column) -> Column:
    return F.ceil(F.year(ts) / 1000).cast("int")


def ceil_to(ts: Column, unit: str) -> Column:
    """Round a timestamp up to the next ``unit`` boundary (unchanged when already on one)."""
    floor = F.date_trunc(unit, ts)
    return F.when(floor == ts, ts).otherwise(F.timestamp_add(unit, F.lit(1), floor))


def overlaps(start1: Column, end1: Column, start2: Column, end2: Column) -> Column:
    """SQL OVERLAPS for two periods."""
    return (start1 < end2) & (start2 < end1)


def truncate_number(col: Column, digits: int) -> Column:
    """Truncate (not round) to ``digits`` decimals."""
    scale = 10 ** digits
    return F.when(col >= 0, F.floor(col * scale)).otherwise(F.ceil(col * scale)) / scale


def text_to_map(col: Column, pair_sep: str = ",", kv_sep: str = ":") -> Column:
    """``str_to_map`` with its separators spelled out (Hive defaults: ``,`` and ``:``)."""
    return F.str_to_map(col, F.lit(pair_sep), F.lit(kv_sep))


def json_value(col: Column, path: str, default=None) -> Column:
    """JSON_VALUE with a default on missing or invalid input."""
    v = F.get_json_object(col, path)
    return v if default is None else F.coalesce(v, F.lit(default))


def is_json(col: Column) -> Column:
    return F.coalesce(F.try_parse_json(col).isNotNull(), F.lit(False))
