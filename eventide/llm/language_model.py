"""Score texts with a language model: prediction by partial matching over bytes.

The model is a table of byte contexts with the counts of what followed them in
all training texts; they run on over the borders of words.  A byte is predicted
from its longest known context; an escape leads to the next shorter one, where
the bytes already ruled out are excluded.  Next to it stands a plain unigram
score from the counts of all training tokens.

Contexts and tokens are counted in one table, which grows with the texts and is
never gathered.  Its most frequent entries, a fixed number, go to every task; the
rest of what a text needs is joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.language import held_out
from eventide.llm.words import LOWER, NON_SPACE, Shared, Words, slices

#: Bytes before a byte that predict it.
DEPTH = 5
#: Entries that every task holds, and those that a task counts before it hands them on.
FREQUENT, COUNTED = 1_500_000, 3_000_000
#: The end of a text is a token of its own; as a line break, it can be no word.
END_HASH, END = np.uint64(1), b"\n"
#: Tokens have negative keys, contexts positive ones.
TOKEN = np.int64(-(1 << 63))


def running_text(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased words of all rows, each with a blank after it, and where each row's text begins.

    DEPTH line breaks stand before a row's text and one ends it, so no context reaches into another row.
    """
    n, counts = len(words.bounds) - 1, words.ends - words.starts
    row = words.rows()
    to = np.cumsum(counts + 1) + (row + 1) * DEPTH + row  # the end of each word with its blank
    out = np.full(int((counts + 1).sum()) + n * (DEPTH + 1), END[0], np.uint8)
    out[to - 1] = 32
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    out[np.repeat(to - 1 - counts, counts) + within] = LOWER[words.data[np.repeat(words.starts, counts) + within]]
    lengths = words.sums(counts + 1) + DEPTH + 1
    return out, np.concatenate([[0], np.cumsum(lengths)]) + DEPTH


def grams(text: np.ndarray) -> np.ndarray:
    """Each byte with the DEPTH bytes before it in one integer, the byte itself lowest."""
    b = text.astype(np.int64)
    out = b.copy()
    for j in range(1, DEPTH + 1):
        out[j:] |= b[:-j] << 8 * j
    return out


def _keys(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some rows; for each token its key and row; for each byte of the running text its key and row."""
    words = Words(column, NON_SPACE)
    rows = np.arange(len(column))
    tokens = np.concatenate([words.hashes(), np.full(len(rows), END_HASH)]).view(np.int64) | TOKEN
    running, begin = running_text(words)
    length = np.diff(begin) - DEPTH
    inside = np.arange(length.sum()) + np.repeat(begin[:-1] - np.cumsum(length) + length, length)
    return words, tokens, np.concatenate([words.rows(), rows]), grams(running)[inside], np.repeat(rows, length)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    known, which = np.unique(np.concatenate(keys), return_inverse=True)
    return known, np.bincount(which, np.concatenate(counts), len(known)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(trained, text) to (key, n): all contexts and tokens of this task's texts, and how often they were learnt from."""
    keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for batch in batches:
        for a, b in slices(batch.column(1)):
            trained = np.asarray(batch.column(0).slice(a, b - a).to_numpy(zero_copy_only=False), bool)
            _, tokens, of_token, contexts, of_context = _keys(batch.column(1).slice(a, b - a))
            part = _merged([tokens, contexts], [trained[of_token], trained[of_context]])
            keys, counts = ([x] for x in _merged([keys[0], part[0]], [counts[0], part[1]]))
            if len(keys[0]) > COUNTED:
                yield pa.RecordBatch.from_arrays([pa.array(keys[0]), pa.array(counts[0])], names=["key", "n"])
                keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    yield pa.RecordBatch.from_arrays([pa.array(keys[0]), pa.array(counts[0])], names=["key", "n"])


class _Level:
    """The known contexts of one length: how often and by how many bytes each was followed, and what the next shorter level excludes."""

    def __init__(self, pairs: np.ndarray, n: np.ndarray):
        self.pairs, self.n = pairs, n
        contexts = pairs >> 8
        self.starts = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]])[: len(pairs)])
        self.contexts, self.kinds = contexts[self.starts], np.diff(np.append(self.starts, len(pairs)))
        self.total = self._sums(n)

    def _sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts) if len(self.starts) else np.zeros(0, np.int64)

    def exclude_from(self, shorter: _Level, bits: int) -> None:
        self.excluded = self._sums(shorter.find(shorter.pairs, shorter.n, self.pairs & ((1 << bits) - 1)))

    @staticmethod
    def find(known: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The value of each wanted key, 0 if it isn't known."""
        if not len(known):
            return np.zeros(len(wanted), np.int64)
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        return np.where(known[at] == wanted, values[at], 0)


def chances(wanted: np.ndarray, n: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The log10 probability of the last byte of each gram after the others.

    ``n`` has the grams' counts in training, all grams with the same two bytes before
    the last one among them; ``pairs`` has the counts of all two bytes.
    """
    order = np.argsort(wanted[n > 0])
    known, count = wanted[n > 0][order], n[n > 0][order]
    levels = {DEPTH: _Level(known, count)}
    for length in range(DEPTH - 1, 1, -1):
        known, count = _merged([known & ((1 << 8 * (length + 1)) - 1)], [count])
        levels[length] = _Level(known, count)
    bytes_ = pairs.reshape(256, 256).sum(0)
    levels |= {1: _Level(np.flatnonzero(pairs), pairs[pairs > 0]), 0: _Level(np.flatnonzero(bytes_), bytes_[bytes_ > 0])}
    for length in range(DEPTH, 0, -1):
        levels[length].exclude_from(levels[length - 1], 8 * length)

    out, so_far, open_ = np.zeros(len(wanted)), np.zeros(len(wanted)), np.ones(len(wanted), bool)
    seen, excluded = np.zeros(len(wanted), np.int64), np.zeros(len(wanted), np.int64)
    for length in range(DEPTH, -1, -1):
        level, context = levels[length], (wanted >> 8) & ((1 << 8 * length) - 1)
        kinds = level.find(level.contexts, level.kinds, context)
        fresh = np.where(kinds > 0, kinds - seen, 0)
        weight = np.where(kinds > 0, level.find(level.contexts, level.total, context) - excluded, 0) + fresh
        here = level.find(level.pairs, level.n, wanted & ((1 << 8 * (length + 1)) - 1))
        hit = open_ & (here > 0)
        out[hit] = so_far[hit] + np.log10(here[hit] / weight[hit])
        open_ &= ~hit
        escape = open_ & (weight > 0)
        so_far[escape] += np.log10(fresh[escape] / weight[escape])
        seen = kinds
        if length:
            excluded = level.find(level.contexts, level.excluded, context)
    out[open_] = so_far[open_] - np.log10(np.maximum(256 - seen[open_], 1))
    return out


def context_values(counted: DataFrame) -> DataFrame:
    """(key, n) of contexts to (key, n, value), the log10 probability of the last byte after the others.

    Contexts that end in the same two bytes lie in one partition, where all longer
    ones are known; the shorter ones are counts of at most 65,536 pairs of bytes.
    """
    pairs = np.zeros(1 << 16, np.int64)
    found = counted.groupBy(F.expr("key & 65535").alias("pair")).agg(F.sum("n").alias("n")).toArrow()
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = list(batches)
        if table:
            keys, n = (np.concatenate([b.column(i).to_numpy() for b in table]) for i in range(2))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n), pa.array(chances(keys, n, pairs))], names=["key", "n", "value"])

    return counted.repartition(F.expr("shiftright(key, 8) & 65535")).mapInArrow(run, "key long, n long, value double")


def _frequent(values: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of the most frequent entries, at most FREQUENT."""
    upto = F.sum("entries").over(Window.orderBy(F.desc("n")))
    sizes = values.groupBy("n").agg(F.count("*").alias("entries")).withColumn("upto", upto)
    least = sizes.where(F.col("upto") <= FREQUENT).agg(F.min("n")).first()[0]
    table = values.where(F.col("n") >= (F.lit(1 << 62) if least is None else F.lit(least))).select("key", "value").toArrow()
    order = np.argsort(table["key"].to_numpy())
    return table["key"].to_numpy()[order], table["value"].to_numpy()[order]


def score_texts(docs: DataFrame, train: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Learn from the rows where ``train`` is true and score all.

    New columns: ``n_tokens`` (words that end at blanks and control characters,
    lower-cased A-Z, and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10, add-one unigrams) and ``score``
    (log10 probability under the byte model).  A null text has just its end.
    Contexts run on from word to word.  An input column with a new one's name is replaced.
    """
    made = T.StructType.fromDDL("n_tokens long, n_known long, train_tokens long, base_score double, score double")
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in {f.name for f in made}]
    whole = F.col(f"`{text}`").cast("string")
    counted = docs.select(F.col(f"`{train}`"), whole).mapInArrow(_count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).checkpoint()
    tokens, kinds = counted.where("key < 0 and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    values = counted.where("key < 0").select("key", "n", F.log10(F.col("n") + 1).alias("value")).union(context_values(counted.where("key >= 0"))).checkpoint()
    frequent = Shared(docs.sparkSession, _frequent(values))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, value = frequent.value
        for batch in batches:
            for a, b in slices(batch.column(1)):
                n, rare = b - a, []

                def look_up(keys: np.ndarray, rows: np.ndarray, rare: list = rare) -> np.ndarray:
                    at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
                    there = known[at] == keys if len(known) else np.zeros(len(keys), bool)
                    rare.append((rows[~there], keys[~there]))
                    return np.where(there, value[at], 0) if len(known) else np.zeros(len(keys))

                words, tokens, of_token, contexts, of_context = _keys(batch.column(1).slice(a, n))
                count, chance = look_up(tokens, of_token), look_up(contexts, of_context)
                sums = [words.counts() + 1, np.bincount(of_token, count > 0, n).astype(np.int64), np.bincount(of_token, count, n), np.bincount(of_context, chance, n)]
                row, key = (np.concatenate(x) for x in zip(*rare))
                order = np.lexsort([key, row])
                row, key = row[order], key[order]
                first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (key[1:] != key[:-1])])[: len(row)])
                ends = pa.array(np.searchsorted(row[first], np.arange(n + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (key[first], np.diff(np.append(first, len(row))))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, n), *map(pa.array, sums), *lists], names=["row", "n_tokens", "n_known", "base", "score", "rare", "times"])

    row = F.struct(*[F.col(f"`{c}`") for c in kept], F.lit(True).alias("a row"))
    fields = T.StructType([T.StructField("row", docs.select(row.alias("row")).schema["row"].dataType), *T.StructType.fromDDL("n_tokens long, n_known long, base double, score double, rare array<long>, times array<long>")])
    scored = docs.select(row.alias("row"), whole).mapInArrow(run, fields).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    # The rest of what each text needs.
    asked = scored.select("id", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("id", F.col("r.rare").alias("key"), "r.times")
    found, token = asked.join(values, "key"), F.col("key") < 0
    more = found.groupBy("id").agg(
        F.sum(F.when(token & (F.col("n") > 0), F.col("times")).otherwise(0)).alias("known"), F.sum(F.when(token, F.col("times") * F.col("value")).otherwise(0.0)).alias("more_base"),
        F.sum(F.when(~token, F.col("times") * F.col("value")).otherwise(0.0)).alias("more_score"),
    )
    joined = scored.drop("rare", "times").join(more, "id", "left").fillna(0, ["known", "more_base", "more_score"])
    base = F.col("base") + F.col("more_base") - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))
    return joined.select(
        *[F.col(f"row.`{c}`") for c in kept], "n_tokens", (F.col("n_known") + F.col("known")).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), (F.col("score") + F.col("more_score")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model and unigram scores of every document, learnt from those that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", held_out("doc_id", 7, 2).alias("held_out"))
    found = score_texts(docs.withColumn("train", ~F.col("held_out")), "train", keep=["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
