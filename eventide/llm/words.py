"""Words of Arrow text columns as numpy arrays: positions, 64-bit hashes and shingle sets.

A text is handled as UTF-8 bytes.  A word is a maximal run of bytes that a
256-entry table keeps; A-Z count as a-z.  Null texts have no words.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Digits, letters and everything beyond ASCII.
ALNUM = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b > 127 for b in range(256)])
# Everything but the blank and the control characters tab to carriage return.
NON_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
STEP = 0x2545F4914F6CDD1D  # odd, so that it has an inverse modulo 2**64
EXACT_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
BYTE_VALUES = EXACT_VALUES[LOWER]
HASH_BYTES = 4 << 20
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * MIX_B
    x = (x ^ (x >> np.uint64(29))) * MIX_A
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", STEP), ("down", pow(STEP, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of each row and the bytes of all rows; null is the empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(ends, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize).astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return offsets - offsets[0], whole[offsets[0] : offsets[-1]]


def slices(column: pa.Array, most_bytes: int = HASH_BYTES, most_rows: int = 4096) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most_bytes`` text each; a longer text is a range of its own."""
    offsets, _ = bytes_of(column)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1
        to = min(max(to, at + 1), at + most_rows, len(column))
        yield at, to
        at = to


class Words:
    """Words of some rows: byte ``starts`` and ``ends``, and ``bounds``, the first word of each row and the end."""

    def __init__(self, column: pa.Array, keep: np.ndarray = ALNUM):
        self.offsets, self.data = bytes_of(column)
        n = len(self.data)
        before, after, cut = (np.zeros(n + 1, bool) for _ in range(3))
        before[1:] = after[:-1] = keep[self.data]
        cut[self.offsets] = True
        self.starts = np.flatnonzero(after & (~before | cut))
        self.ends = np.flatnonzero(before & (~after | cut))
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values``, one for each word, by row."""
        total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def hashes(self, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
        """A 64-bit hash of each word; with EXACT_VALUES, A-Z differ from a-z."""
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            base = self.starts[at]
            to = max(int(np.searchsorted(self.ends, base + HASH_BYTES, "right")), at + 1)
            part = self.data[base : self.ends[to - 1]]
            up, down = _powers(max(len(part), 1 << 16))
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(values[part] * up[: len(part)], out=total[1:])
            first = self.starts[at:to] - base
            out[at:to] = (total[self.ends[at:to] - base] - total[first]) * down[first]
            at = to
        return mix(out)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words; windows that cross rows are hashed as well."""
    n = max(len(hashes) - size + 1, 0)
    out = np.full(n, size, np.uint64)
    for j in range(size):
        out = out * MIX_A + hashes[j : n + j]
        out ^= out >> np.uint64(31)
    return mix(out)


def long_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """As ``windows``, with other hashes, in a time that does not depend on ``size``."""
    n = max(len(hashes) - size + 1, 0)
    up, down = _powers(max(len(hashes), 1 << 16))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)])
    return mix((total[size:][:n] - total[:n]) * down[:n])


#: A shingle is named by the upper 52 bits of its hash, so that a row number fits above it in one integer.
TOKEN_BITS = 52


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each row in ascending order, and where each row's begin and end.

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.  At most 4096 rows at a time.
    """
    hashes, counts = words.hashes(), words.counts()
    rows = words.rows()
    whole = windows(hashes, size)
    own = rows[: len(whole)] == rows[size - 1 :][: len(whole)]
    tokens, at = whole[own], rows[: len(whole)][own]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        made = counts[short].astype(np.uint64)
        for j in range(size - 1):
            there = counts[short] > j
            made[there] = made[there] * MIX_A + hashes[words.bounds[short[there]] + j]
            made ^= made >> np.uint64(31)
        tokens, at = np.concatenate([tokens, mix(made)]), np.concatenate([at, short])
    keys = (at.astype(np.uint64) << np.uint64(TOKEN_BITS)) | (tokens >> np.uint64(64 - TOKEN_BITS))
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    edges = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(TOKEN_BITS))
    return keys & np.uint64(2**TOKEN_BITS - 1), edges


class Shared:
    """A broadcast value whose classes travel with it, so executors need not have this package installed."""

    def __init__(self, spark: SparkSession, value: object):
        self._data, self._value = spark.sparkContext.broadcast(cloudpickle.dumps(value)), None

    def __getstate__(self) -> dict:
        return {"_data": self._data, "_value": None}

    @property
    def value(self):
        if self._value is None:
            self._value = pickle.loads(self._data.value)
        return self._value


def map_text(docs: DataFrame, fn: Callable[[pa.Array], list[pa.Array]], fields: str, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add the columns ``fields`` that ``fn`` computes from the texts of each Arrow batch.

    ``keep`` names the columns to carry along, all by default.  An input column
    with the name of a new one is replaced.
    """
    new = T.StructType.fromDDL(fields)
    names = {f.name.lower() for f in new}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("text of the row"))
    if text in kept:
        source = source.drop(F.col(f"`{text}`"))
    order = [source.columns.index("text of the row" if c == text else c) for c in kept]
    schema = T.StructType([docs.schema[c] if c != text else T.StructField(c, T.StringType()) for c in kept] + list(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            for at, to in slices(column):
                made = fn(column.slice(at, to - at))
                yield pa.RecordBatch.from_arrays([batch.column(i).slice(at, to - at) for i in order] + made, names=schema.names)

    return source.mapInArrow(run, schema)


def pack(docs: DataFrame, text: str = "text") -> DataFrame:
    """The text and, in one column, all others, so that no name can clash with those of an operator."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text] or [F.lit(True).alias("there")]
    return docs.select(F.struct(*others).alias("row"), F.col(f"`{text}`").alias("text"))


def unpack(packed: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """The columns that were packed."""
    return packed.select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in columns])


def sized(df: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most`` (small) rows; larger ones join by a shuffle."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
