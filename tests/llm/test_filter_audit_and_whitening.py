"""Filter orders and whitened vectors, compared with plain Python.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tickerlake.llm.filter_audit import audit_filters
from tickerlake.llm.whitening import eigenvalues_above, leading_components, whiten


def faults(text: str) -> str:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    return "".join(name for name, fails in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}.items() if fails)


def test_filter_audit_equals_a_run_of_every_order(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["w", "W"]) + str(rng.randrange(rng.choice([20, 10 ** 6]))) + rng.choice(["", "", "", "", "é"])
                      for _ in range(rng.choice([5, 150]))) + rng.choice(["", "", " #|"]) for _ in range(80)]
    texts += texts[:30] + [None, "", None, "x" * 50000, "A\x0bb\x1cc d " * 60]
    rows = [(i, t, rng.choice(["en", "de", None, ""]), "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    rows += [rows[0], (None, texts[0], "en", "x"), (None, None, None, None)]
    labels = [(i, rng.random() < 0.5, rng.random() < 0.3) for i in range(0, len(texts), 2)] + [(2, True, None), (None, True, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, outcome string").repartition(4)
    marks = spark.createDataFrame(labels, "id long, good boolean, toxic boolean")

    first = {}
    for i, text, _, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    good, toxic = {i for i, g, _ in labels if g and i is not None}, {i for i, _, t in labels if t and i is not None}
    judged = [(lang or "", faults(text or "") + "E" * (i is not None and first[text or ""] != i), i) for i, text, lang, _ in rows]
    expected, shapley = {}, Counter()
    for order in permutations("ABCDE"):
        for part in {p for p, _, _ in judged}:
            left = [(f, i) for p, f, i in judged if p == part]
            for step, name in enumerate(order, 1):
                gone = [i for f, i in left if name in f]
                failing = [f for p, f, _ in judged if p == part and name in f]
                left = [(f, i) for f, i in left if name not in f]
                shapley[part, name] += len(gone)
                expected[part, "".join(order), step] = (len(left), len(gone), len(failing) - len(gone), failing.count(name),
                                                        len([i for i in gone if i in good]), len([i for i in gone if i in toxic]))
    found = {(r[0], r[1], r[2]): tuple(r)[3:] for r in audit_filters(docs, marks).collect()}
    assert found == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert audit_filters(docs.limit(0), marks).count() == 0


@pytest.mark.parametrize("values", [[9, 5, 2, 1, 0.5, 0.1], [4, 4, 4, 1, 1, 0], [1, 1 - 1e-9, 1e-5, 1e-6, 0, 0], [3, 0, 0, 0, 0, 0]])
def test_components_are_the_leading_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    assert [eigenvalues_above(matrix, s) for s in (-1, 0.7, 2.5)] == [sum(v > s for v in values) for s in (-1, 0.7, 2.5)]
    found, vectors = leading_components(matrix, 4)
    assert np.allclose(found, [v for v in values if v][:4], rtol=1e-8, atol=1e-14)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-13 * sum(values))


def test_whitened_vectors_equal_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(3, 0.2, 12)).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [None] + [0.0] * 11, [-0.0] * 12]
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:50] * 3 + odd)] + [(0, vectors[0], None), (None, vectors[1], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, size string").repartition(5)
    found = whiten(frame).toPandas()
    assert len(found) == 4 * (len(rows) - 6)

    x = np.floor(256 * np.array([v for _, v, _ in rows if v and len(v) == 12 and np.isfinite(np.array(v, float)).all()], float))
    fit = np.unique(x, axis=0)
    values, turn = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, turn = values[::-1][:4], turn[:, ::-1][:, :4]
    expected = (x - fit.mean(axis=0)) @ turn / np.sqrt(values)
    found = found.sort_values(["component", "id"])
    for k in range(4):
        own = found[found["component"] == k + 1]
        mine, theirs = np.sort(own["whitened"]), np.sort(expected[:, k])
        assert min(np.abs(mine - theirs).max(), np.abs(mine + theirs[::-1]).max()) < 1e-9
        assert np.allclose(own["explained"], values[k] / np.trace(np.cov(fit.T, bias=True)), rtol=1e-9)
        assert sorted(map(int, own["deviation"])) == sorted(((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).astype(int))
    assert set(found["n"]) == {len(fit)} and found["identity_error"].max() < 1e-9


def test_vectors_without_variance_and_huge_ones(spark):
    schema = "vec_id long, embedding array<double>"
    alone = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert len(alone) == 4 and {r["whitened"] for r in alone} == {None} and {r["deviation"] for r in alone} == {0}
    huge = whiten(spark.createDataFrame([(1, [1e15, 0.0]), (2, [-1e15, 0.0]), (3, [1e300, 0.0])], schema)).collect()
    assert {(r["id"], r["component"]) for r in huge} == {(1, 1), (1, 2), (2, 1), (2, 2)}
    assert {int(r["deviation"]) for r in huge} == {(2 * 256 * 10 ** 15) ** 2}
    assert sorted(round(r["whitened"], 9) for r in huge if r["component"] == 1) == [-1, 1]
    assert whiten(spark.createDataFrame([], schema)).count() == 0
