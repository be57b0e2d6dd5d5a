"""Language identification by cross-parsing entropy.

A suffix automaton of labelled text is built for each language.  A document is
parsed greedily into the longest phrases that occur in that text; the language
that needs the fewest phrases for the document's bytes wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.words import LOWER, Shared, bytes_of, map_text, pack, unpack

UNDETERMINED = "und"
LANE = 512


class PhraseTable:
    """Transitions of a suffix automaton over byte classes; a negative entry ends a phrase and starts the next."""

    def __init__(self, sample: bytes):
        codes = LOWER[np.frombuffer(sample, np.uint8)]
        seen = np.unique(codes)
        self.classes = np.zeros(256, np.uint8)
        self.classes[seen] = np.arange(1, len(seen) + 1)
        self.classes = self.classes[LOWER]
        self.width = len(seen) + 2  # class 0: bytes the sample lacks; the last class: padding
        table = np.full((len(sample) * 2 + 2, self.width), -1, np.int32)
        size = self._build(table, self.classes[np.frombuffer(sample, np.uint8)].tolist())
        table = table[:size]
        again = np.where(table[0] < 0, 0, table[0])  # what follows a phrase's end
        table = np.where(table < 0, -(again * self.width) - 1, table * self.width)
        table[:, -1] = np.arange(size) * self.width
        self.next = table.astype(np.int32).ravel()

    @staticmethod
    def _build(table: np.ndarray, codes: list[int]) -> int:
        link, length, steps, last = [-1], [0], [{}], 0
        for c in codes:
            new = len(link)
            link.append(0), length.append(length[last] + 1), steps.append({})
            at = last
            while at >= 0 and c not in steps[at]:
                steps[at][c] = new
                at = link[at]
            if at >= 0:
                to = steps[at][c]
                if length[at] + 1 == length[to]:
                    link[new] = to
                else:
                    twin = len(link)
                    link.append(link[to]), length.append(length[at] + 1), steps.append(dict(steps[to]))
                    while at >= 0 and steps[at].get(c) == to:
                        steps[at][c] = twin
                        at = link[at]
                    link[to] = link[new] = twin
            last = new
        for at, to in enumerate(steps):
            table[at, list(to)] = list(to.values())
        return len(link)

    def phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Phrases that each column of ``lanes`` (bytes, padded with the class -1) needs."""
        at, ended = np.zeros(lanes.shape[1], np.int32), np.zeros(lanes.shape[1], np.int32)
        for codes in lanes:
            at = self.next[at + codes]
            end = at >> 31  # -1 where a phrase ends
            ended -= end
            at ^= end
        return ended


def _lanes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into pieces of at most LANE bytes, one piece a column, and the row of each; 256 is padding."""
    pieces = -(-np.diff(offsets) // LANE)
    row = np.repeat(np.arange(len(pieces)), pieces)
    start = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * LANE
    place = start[:, None] + np.arange(LANE)
    codes = np.where(place < offsets[row + 1][:, None], data[np.minimum(place, max(len(data) - 1, 0))] if len(data) else 0, 256)
    return np.ascontiguousarray(codes.T.astype(np.int16)), row


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", texts: int = 64, chars: int = 600) -> dict[str, bytes]:
    """A bounded sample of text for each language: the first ``chars`` characters of up to ``texts`` documents.

    The documents are those with the smallest text hashes, each text once, so
    reruns learn the same.  Rows without language or text are not used.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(F.col(lang).cast("string").alias("lang"), F.xxhash64(text).alias("h"), F.substring(text, 1, chars).alias("text"))
    best = Window.partitionBy("lang").orderBy("h")
    chosen = known.select("lang", "h").distinct().withColumn("n", F.row_number().over(best)).where(F.col("n") <= texts).drop("n")
    sample = known.join(F.broadcast(chosen), ["lang", "h"]).dropDuplicates(["lang", "h"])
    found: dict[str, list[tuple[int, str]]] = {}
    for row in sample.collect():
        found.setdefault(row.lang, []).append((row.h, row.text))
    return {k: "\n".join(t for _, t in sorted(v)).encode() for k, v in sorted(found.items())}


def identify_languages(docs: DataFrame, samples: dict[str, bytes], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to each document.

    The prediction is the language whose sample parses the whole text into the
    fewest phrases, ties going to the first in name order; null, empty and
    letterless texts are ``und`` with score 0, and so is everything if no
    language was learnt.  The score is the share of phrases saved against the
    second best language (1 if there is only one).
    """
    tables = Shared(docs.sparkSession, [(k, PhraseTable(v)) for k, v in sorted(samples.items())])

    def run(column: pa.Array) -> list[pa.Array]:
        offsets, data = bytes_of(column)
        n = len(column)
        letter = np.concatenate([[0], np.cumsum((LOWER[data] >= 97) & (LOWER[data] <= 122))])
        lettered = letter[offsets[1:]] > letter[offsets[:-1]]
        for i in np.flatnonzero(~lettered & (np.diff(offsets) > 0)):
            lettered[i] = any(c.isalpha() for c in column[int(i)].as_py())
        needed = np.full((max(len(tables.value), 2), n), np.inf)
        lanes, row = _lanes(offsets, data)
        for k, (_, table) in enumerate(tables.value):
            classes = np.append(table.classes, table.width - 1).astype(np.int32)
            needed[k] = np.bincount(row, table.phrases(classes[lanes]), n) + 1
        first, second = np.sort(needed, axis=0)[:2]
        lettered &= np.isfinite(first)
        names = np.array([k for k, _ in tables.value] + [UNDETERMINED], object)
        best = np.where(lettered, np.argmin(needed, axis=0), len(tables.value))
        score = np.where(lettered, 1 - np.divide(first, second, out=np.zeros(n), where=np.isfinite(second)), 0.0)
        return [pa.array(names[best], pa.string()), pa.array(score)]

    return map_text(docs, run, "lang_pred string, lang_score double", keep, text)


def held_out(column: str, parts: int, rest: int) -> Column:
    """Whether the CRC-32 of an id as text leaves ``rest`` when divided by ``parts``; a null id is not held out."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts == rest, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from the documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    samples = learn_languages(docs.where(~held_out("doc_id", 3, 1)))
    found = identify_languages(docs, samples, keep=["doc_id"])
    return found.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def documents_in_a_language(docs: DataFrame) -> DataFrame:
    """Documents written in some language, with their columns; those without any letters go.

    Without any labelled text no language can be told, and all texts with letters stay.
    """
    samples = learn_languages(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(pack(docs), samples)
    return unpack(found.where(F.col("lang_pred") != UNDETERMINED), docs.columns)
