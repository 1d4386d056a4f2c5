"""Whitening and hard-negative mining against plain versions, on small invented vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mvtariff.llm import hard_negatives, whitening
from mvtariff.llm.contour import largest_eigenpairs
from mvtariff.llm.staging import staged

SCHEMA = "vec_id long, embedding array<float>, label int, x int, pair int, n int"
NAN, INFINITE = float("nan"), float("inf")


def vectors(seed: int, n: int, size: int, spread: float = 1.0) -> np.ndarray:
    return (np.random.default_rng(seed).standard_normal((n, size)) * np.linspace(spread, 0.1, size)).astype(np.float32)


def table(spark, rows):
    """Rows of (vec_id, vector, label), beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v if v is None else [c if c is None else float(c) for c in v], label, 1, 1, 1) for i, v, label in rows], SCHEMA)


def whole(v) -> np.ndarray:
    return np.floor(256 * np.array(v, float)).astype(int)


@pytest.mark.parametrize("values", [[9, 7, 4, 2, 1, 0.5], [5, 5, 5, 1, 1, 0], [3, 2, 2, 2, 2, 2], [0] * 6, [1, 0, 0, 0, 0, 0], [2], []])
def test_eigenpairs_of_known_matrices(values):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    found, components = largest_eigenpairs((matrix + matrix.T) / 2, 4)
    assert found == pytest.approx(values[:4], abs=1e-13)
    assert np.abs(matrix @ components - components * found).max(initial=0) < 1e-13
    assert np.abs(components.T @ components - np.eye(len(found))).max(initial=0) < 1e-13


def test_whitened_components_match_a_plain_decomposition(spark):
    some = vectors(1, 60, 12)
    rows = [(i, v, 0) for i, v in enumerate(some)] + [(100 + i, some[7], 0) for i in range(40)] + [(7, some[7], 0), (None, some[8], None)]
    broken = [(200, None, 0), (201, [None] + [0.5] * 11, 0), (202, [NAN] + [0.5] * 11, 0), (203, [-INFINITE] * 12, 0), (204, [0.5] * 3, 0), (205, [], 0)]
    found = whitening.whitened(table(spark, rows + broken), 4).collect()
    points = np.unique(whole(some), axis=0)
    n, sums, covariance = len(points), points.sum(axis=0), np.cov(points.T, bias=True)
    values, components = np.linalg.eigh(covariance)
    assert sorted(((r.vec_id, r.component) for r in found), key=str) == sorted(((i, k) for i, _, _ in rows for k in (1, 2, 3, 4)), key=str)
    by_id = {i: whole(v) for i, v, _ in rows}
    signs = {}
    for r in found:
        expected = (by_id[r.vec_id] - sums / n) @ components[:, -r.component] / values[-r.component] ** 0.5
        sign = signs.setdefault(r.component, np.sign(expected * r.whitened))
        assert r.whitened == pytest.approx(sign * expected, abs=1e-10)
        assert r.explained == pytest.approx(values[-r.component] / np.trace(covariance), rel=1e-10)
        assert (r.n, int(r.deviation), r.identity_error < 1e-10) == (n, ((n * by_id[r.vec_id] - sums) ** 2).sum(), True)


def test_deviations_beyond_64_bits_are_exact():
    x, sums, n = np.array([[4_000_000, -3], [0, 5]]), [-(7 << 50), 12_345_678_901_234], 10**9
    assert whitening._deviations(x, n, sums) == [sum((n * int(c) - s) ** 2 for c, s in zip(v, sums)) for v in x]


def test_vectors_without_variance_have_no_components(spark):
    assert whitening.whitened(table(spark, []), 4).collect() == []
    assert whitening.whitened(table(spark, [(1, [0.5, 0.25], 0)] * 3), 4).collect() == []
    line = whitening.whitened(table(spark, [(i, [i / 4, i / 2], 0) for i in range(5)]), 4).collect()
    assert {(r.component, round(r.explained, 12)) for r in line} == {(1, 1.0)}


def plain_negatives(rows, is_anchor, n_positives, n_negatives):
    """Hard negatives by sorting all rows for every anchor."""
    found = []
    for anchor, v, label in filter(lambda row: is_anchor(row[0]), rows):
        ranked = sorted((-int(whole(v) @ whole(w)), i, other) for i, w, other in rows if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:n_positives]:
            fitting = [r for r in ranked if r[2] != label and -80 * score <= -100 * r[0] <= -100 * score][:n_negatives]
            found += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(fitting)]
    return sorted(found)


@pytest.mark.parametrize("size", [3, 8, 20])
def test_hard_negatives_match_a_plain_search(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "staged", lambda table, name: staged(table, name).repartition(5))
    some = np.abs(vectors(size, 150, size, 2.0)) * np.random.default_rng(0).choice([1, -1], (150, 1), p=[0.9, 0.1])
    rows = [(i, some[i % 140], i % 3) for i in range(150)]
    broken = [(1000, some[0], None), (None, some[0], 1), (1010, None, 1), (1020, [NAN] * size, 1), (1030, [1.0], 1)]
    expected = plain_negatives(rows, lambda i: i % 10 == 0, 3, 4)
    for sums in (hard_negatives.TABLE_SUMS, 2048):
        monkeypatch.setattr(hard_negatives, "TABLE_SUMS", sums)
        found = hard_negatives.hard_negatives(table(spark, rows + broken), F.col("vec_id") % 10 == 0, 3, 4)
        assert sorted(map(tuple, found.collect())) == expected and len(expected) > 50


def test_hard_negatives_of_few_rows(spark):
    anchors = F.col("vec_id") % 10 == 0
    assert hard_negatives.hard_negatives(table(spark, []), anchors).collect() == []
    assert hard_negatives.hard_negatives(table(spark, [(1, [1.0], 0)]), anchors).collect() == []
    twice = [(10, [1.0], 0), (10, [1.0], 0), (1, [1.0], 0), (2, [0.9], 1)]
    assert sorted(map(tuple, hard_negatives.hard_negatives(table(spark, twice), anchors).collect())) == [(10, 1, 1, 2, 65536, 58880)] * 2
