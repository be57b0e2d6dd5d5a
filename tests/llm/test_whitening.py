"""Whitening against numpy, on vectors made up for the tests."""

import numpy as np
import pytest

from eventide.llm import whitening
from eventide.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, x string, index int, values int"


def made_up(n, size, seed=1):
    draw = np.random.default_rng(seed)
    return draw.normal(size=(n, size)) @ draw.normal(size=(size, size)) + draw.normal(size=size) * 5


def brute_force(vectors, k):
    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = (n * fit - sums) / n
    covariance = centred.T @ centred / n
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:k]
    return n, ((n * x - sums) ** 2).sum(1), (n * x - sums) / n @ (directions[:, order] / np.sqrt(variances[order])), variances[order] / np.trace(covariance)


def test_equals_numpy_with_copies_and_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK", 7)
    monkeypatch.setattr(whitening, "TASK_BLOCKS", 2)
    vectors = made_up(150, 10).tolist()
    vectors += [vectors[3]] * 80
    rows = [(i, v, "a", 1, 2) for i, v in enumerate(vectors)]
    got = sorted(whiten(spark.createDataFrame(rows, SCHEMA), 4).collect(), key=lambda r: r.id)
    n, deviation, whitened, explained = brute_force(vectors, 4)
    found = np.array([r.whitened for r in got])
    assert [r.id for r in got] == list(range(230)) and {r.n for r in got} == {n}
    assert [int(r.deviation) for r in got] == deviation.tolist()
    assert np.abs(found * np.sign((found * whitened).sum(0)) - whitened).max() < 1e-9
    assert np.allclose(got[0].explained, explained) and got[0].identity_error < 1e-9


@pytest.mark.parametrize("bad", [None, [], [1.0, None, 2.0], [float("nan"), 0.0, 1.0], [1.0, float("inf"), 0.0], [1.0]])
def test_unusable_vectors_are_left_out(spark, bad):
    rows = [(i, v, "a", 1, 2) for i, v in enumerate(made_up(12, 3).tolist())]
    with_bad = whiten(spark.createDataFrame([*rows, (99, bad, None, None, None)], SCHEMA), 2)
    assert sorted(r.id for r in with_bad.collect()) == list(range(12))


def test_equal_vectors_repeated_ids_and_an_empty_table(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<double>")
    got = whiten(same).collect()
    assert len(got) == 3 and all(r.whitened == [] and r.deviation == 0 and r.n == 1 for r in got)
    assert whiten(same.limit(0)).collect() == []
