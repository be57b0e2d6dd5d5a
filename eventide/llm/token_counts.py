"""Token counts by greedy longest match against a public vocabulary.

The vocabulary's pieces form a trie with failure links.  Each node knows how
many pieces are complete when the match leaves it, so a word's number of pieces
comes out of one pass over its bytes without building any piece.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import EXACT_VALUES, NON_SPACE, Shared, Words, map_text


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file: one base64 piece and its rank a line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceAutomaton:
    """Failure-link trie over bytes.  Every single byte counts as a piece, so each word can be matched."""

    def __init__(self, pieces: list[bytes]):
        children: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in {*pieces, *(bytes([b]) for b in range(256))}:
            at = 0
            for b in piece:
                if b not in children[at]:
                    children[at][b] = len(children)
                    children.append({})
                    whole.append(False)
                at = children[at][b]
            whole[at] = at > 0
        fail, popped = [-1] * len(children), [0] * len(children)
        level = [0]
        while level:
            below = []
            for parent in level:
                for b, node in children[parent].items():
                    below.append(node)
                    if whole[node]:
                        fail[node], popped[node] = 0, 1
                        continue
                    at, pops = fail[parent], popped[parent]
                    while b not in children[at]:
                        pops += popped[at]
                        at = fail[at]
                    fail[node], popped[node] = children[at][b], pops
            level = below
        edges = sorted((at << 8 | b, to) for at, by in enumerate(children) for b, to in by.items())
        self.keys, self.to = np.array(edges, np.int64).T.copy()
        self.fail, self.popped = np.array(fail), np.array(popped)

    def counts(self, starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Pieces of each word, taken with one blank before it."""
        at, pieces = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        order = np.argsort(starts - ends, kind="stable")  # the longest first, so that the words still going lead
        starts, lengths = starts[order], (ends - starts)[order]
        for step in range(-1, int(lengths[0]) if len(lengths) else -1):
            going = int(np.searchsorted(-lengths, -step, "left")) if step >= 0 else len(starts)
            byte = data[starts[:going] + step].astype(np.int64) if step >= 0 else np.full(going, 32)
            self._step(at, pieces, np.arange(going), byte)
        while (left := np.flatnonzero(at)).size:
            pieces[left] += self.popped[at[left]]
            at[left] = self.fail[at[left]]
        out = np.empty_like(pieces)
        out[order] = pieces
        return out

    def _step(self, at: np.ndarray, pieces: np.ndarray, lanes: np.ndarray, byte: np.ndarray) -> None:
        while lanes.size:
            key = at[lanes] << 8 | byte
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[place] == key
            at[lanes[there]] = self.to[place[there]]
            lanes, byte = lanes[~there], byte[~there]
            pieces[lanes] += self.popped[at[lanes]]
            at[lanes] = self.fail[at[lanes]]


def count_tokens(docs: DataFrame, pieces: list[bytes], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes``, ``n_words`` and ``n_tokens`` to each document.

    Words end at blanks, tabs and line breaks; each is split with the blank
    before it, always taking the longest piece that fits.  Null and empty texts
    have no tokens.
    """
    automaton = Shared(docs.sparkSession, PieceAutomaton(pieces))

    def run(column: pa.Array) -> list[pa.Array]:
        words = Words(column, NON_SPACE)
        _, first, which = np.unique(words.hashes(EXACT_VALUES), return_index=True, return_inverse=True)
        tokens = automaton.value.counts(words.starts[first], words.ends[first], words.data)
        return [pa.array(np.diff(words.offsets)), pa.array(words.counts()), pa.array(words.sums(tokens[which]))]

    return map_text(docs, run, "n_bytes long, n_words long, n_tokens long", keep, text)


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document; ``vocabulary`` is a rank file, by default the 50k one in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs, read_pieces(path), keep=["doc_id"]).select("doc_id", F.col("n_bytes"), "n_words", "n_tokens")
