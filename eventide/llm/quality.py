"""Compression quality classifier.

Two zstandard dictionaries are built from text labelled good and bad.  A text
that the good dictionary compresses better than the bad one resembles the good
texts; the size difference, as a share of the text, becomes a probability
through a logistic curve fitted on labelled texts kept out of the dictionaries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.language import held_out
from eventide.llm.words import Shared, bytes_of, map_text

#: Texts are compressed in blocks of this many bytes, so that the dictionaries matter all along a long text.
BLOCK = 1024
#: The compression level: lower ones miss many of a dictionary's phrases, higher ones take much longer.
LEVEL = 5
#: Bytes of a text that go into a dictionary at least; with many texts, as many as fit.
EXCERPT = 400


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    intercept: float = 0.0
    slope: float = 0.0

    def differences(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Bytes that the good dictionary saves against the bad one, as a share of each text's bytes (and some more, as a few words tell little)."""
        sizes = []
        for words in (self.good, self.bad):
            known = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            packer = zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False)
            view = memoryview(data)
            sizes.append([sum(len(packer.compress(view[i : min(i + BLOCK, b)])) for i in range(a, b, BLOCK)) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)])
        return (np.array(sizes[1]) - np.array(sizes[0])) / (np.diff(offsets) + EXCERPT // 4)

    def scores(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + self.slope * self.differences(offsets, data))))


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, sample: int, chars: int) -> list[tuple[str, int]]:
    """Up to ``sample`` texts of each label (0 and 1), those with the smallest hashed ids, cut to ``chars`` characters."""
    labels = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"), F.min(label).alias("least")).where("label = least")
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = labels.where("label = 0").orderBy(*order).limit(sample).union(labels.where("label = 1").orderBy(*order).limit(sample))
    rows = docs.join(F.broadcast(chosen), "doc_id").where(F.length("text") > 0).groupBy("doc_id").agg(F.max("label").alias("label"), F.min(F.substring("text", 1, chars)).alias("text")).collect()
    return [(r.text, r.label) for r in sorted(rows, key=lambda r: r.doc_id)]


def learn_quality(texts: list[tuple[str, int]], dictionary_bytes: int = 110_000) -> QualityModel:
    """Build both dictionaries from every other text of a label and fit the curve on the rest.

    With no labelled text of one kind, every score is the share of good texts (one half without any).
    """
    sides = {k: [t.encode() for t, label in texts if label == k] for k in (0, 1)}
    share = (len(sides[1]) + 1) / (len(texts) + 2)
    if not sides[0] or not sides[1]:
        return QualityModel(b"", b"", float(np.log(share / (1 - share))))

    def dictionary(side: list[bytes]) -> bytes:
        chosen = side[::2][: max(1, dictionary_bytes // EXCERPT)]
        return b"\n".join(t[: max(EXCERPT, dictionary_bytes // len(chosen))] for t in chosen)[:dictionary_bytes]

    model = QualityModel(dictionary(sides[1]), dictionary(sides[0]))
    rest = [(t, k) for k in (0, 1) for t in sides[k][1::2] or sides[k]]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t, _ in rest])])
    x = model.differences(offsets, np.frombuffer(b"".join(t for t, _ in rest), np.uint8))
    model.intercept, model.slope = fit_logistic(x, np.array([k for _, k in rest], float))
    return model


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4) -> tuple[float, float]:
    """Intercept and slope by Newton's method."""
    scale = float(np.std(x)) or 1.0
    columns = np.stack([np.ones(len(x)), x / scale], 1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(columns @ beta, -30, 30)))
        curve = (columns * (p * (1 - p))[:, None]).T @ columns + ridge * len(x) * np.eye(2)
        step = np.linalg.solve(curve, columns.T @ (y - p) - ridge * len(x) * beta)
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1] / scale)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) of the whole text; null texts count as empty."""
    shared = Shared(docs.sparkSession, model)

    def run(column: pa.Array) -> list[pa.Array]:
        return [pa.array(shared.value.scores(*bytes_of(column)))]

    return map_text(docs, run, "quality_score double", keep, text)


def document_quality(spark: SparkSession, folder: str, sample: int = 2000, chars: int = 4000, good_from: float = 0.7) -> DataFrame:
    """The quality of every document, learnt from a bounded sample of labelled documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out("doc_id", 4, 2))
    model = learn_quality(sample_labelled(docs.select("doc_id", "text"), labels, "quality", sample, chars))
    found = score_quality(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= good_from).cast("int").alias("predicted"))
