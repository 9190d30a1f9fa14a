"""Near-duplicate vectors against brute force."""

import numpy as np
import pytest

from motorlens.llm import vector_dedup
from motorlens.llm.vector_dedup import linked_vectors, sign_bits


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((60, 16))
    vectors = np.repeat(centres, 10, axis=0) + rng.standard_normal((600, 16)) * 0.15
    vectors[100:140] = vectors[100]  # equal vectors
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    low = np.arange(600)
    for _ in range(600):
        low = np.minimum(low, np.where(linked, low, 600).min(axis=1))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [0.0] * 16, "x"), (902, [float("nan")] * 16, "x"), (903, [1.0, None], "x"), (904, [], "x"), (905, [1.0], "x"), (None, vectors[0].tolist(), "x")]
    got = {r.id: r for r in linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, id string")).collect()}
    assert len(got) == len(rows) + len(odd)
    for i in range(600):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (linked[i].sum() - 1, low[i], i == low[i])
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903, 904, 905, None))


def test_sign_bits_grow_with_the_table():
    assert sign_bits(0) == sign_bits(100_000) == 10
    assert 10**8 / 2 ** sign_bits(10**8) <= 128


def test_low_recall_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "MAX_PASSES", 1)
    monkeypatch.setattr(vector_dedup, "MIN_RECALL", 1.1)  # out of reach
    rows = [(i, [1.0, i / 1000]) for i in range(20)]
    with pytest.raises(RuntimeError, match="recall 1.0000 on"):
        linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))


def test_vectors_without_links(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(5).standard_normal((300, 32)))]
    got = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(got) == 300 and all(r.n_links == 0 and r.kept for r in got)
