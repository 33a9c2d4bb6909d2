import random

import numpy as np
import pytest

from colloscope.plans.word_vectors import word_vectors_by_decade

PAIRS = "w1 string, w2 string, decade string, weight double"


def _matrix(rows, decade):
    rows = [r for r in rows if r[2] == decade]
    words, partners = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    matrix = np.zeros((len(words), len(partners)))
    for w1, w2, _, weight in rows:
        matrix[words.index(w1), partners.index(w2)] = weight
    return words, matrix


def test_vectors_explain_as_much_as_an_exact_decomposition(spark, scratch):
    draw, size = random.Random(3), 5
    rows = [(f"w{i}", f"p{j}", decade, draw.uniform(0.1, 2) + 3 * (i % 4 == j % 4))
            for decade in ("1980-1989", "1990-1999", "2010-2019") for i in range(60) for j in range(70) if draw.random() < 0.2]
    rows += [("Lone", "pair", "1900-1909", 1.5), ("w1", "pair", "1900-1909", 0.5)]
    found = word_vectors_by_decade(spark.createDataFrame(rows, PAIRS).repartition(3), f"{scratch}/run", size).collect()
    vectors = {(r.decade, r.word): np.array(r.vector) for r in found}
    assert len(vectors) == len(found) and set(vectors) == {(r[2], r[0]) for r in rows}

    for decade in {r[2] for r in rows}:
        words, matrix = _matrix(rows, decade)
        learned = np.stack([vectors[decade, word] for word in words])
        best = (np.linalg.svd(matrix, compute_uv=False)[:size] ** 2).sum()
        # The nearest matrix with these dot products between its rows.
        explained = 2 * np.linalg.svd(matrix.T @ learned, compute_uv=False).sum() - (learned**2).sum()
        assert learned.shape[1] == size and 0.95 * best <= explained <= best * (1 + 1e-9)

    # No rotation brings a decade nearer to the one before: the product of both is symmetric, with no negative direction.
    words = [word for decade, word in vectors if decade == "1990-1999" and ("1980-1989", word) in vectors]
    product = sum(np.outer(vectors["1990-1999", word], vectors["1980-1989", word]) for word in words)
    assert product == pytest.approx(product.T, abs=1e-6) and np.linalg.eigvalsh(product).min() > -1e-6
    for r in found:
        if r.decade == "1990-1999" and r.word in words:
            a, b = vectors[r.decade, r.word], vectors["1980-1989", r.word]
            assert r["shift"] == pytest.approx(1 - a @ b / np.linalg.norm(a) / np.linalg.norm(b))
        else:
            assert r["shift"] is None


def test_no_pairs_give_no_vectors(spark, scratch):
    assert word_vectors_by_decade(spark.createDataFrame([], PAIRS), f"{scratch}/run").count() == 0
