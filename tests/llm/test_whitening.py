"""Whitening, against the eigenvectors of the plain covariance matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelyze.llm import whitening


def plain(vectors: list, components: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    x = np.array([[math.floor(1024 * c) for c in v] for v in vectors], dtype=object)
    total, n = x.sum(axis=0), len(x)
    centred = ((n * x - total) / n).astype(np.float64)
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variance)[:components]
    return centred @ axes[:, order] / np.sqrt(variance[order]), variance[order] / variance.sum(), [int(d) for d in ((n * x - total) ** 2).sum(axis=1)]


@pytest.mark.parametrize("shift", [0.0, 3000.0])
def test_components_equal_the_eigenvectors_of_the_covariance(spark, shift):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(400, 12)) @ np.diag(np.geomspace(4, 0.02, 12)) @ np.linalg.qr(draw.normal(size=(12, 12)))[0] + shift
    good = [[float(np.float32(c)) for c in v] for v in vectors]
    good += [good[0], good[0]]
    odd = [None, [None] * 12, [math.nan] + good[0][1:], good[0][:-1] + [math.inf]]
    rows = [(i, v, "x") for i, v in enumerate(good)] + [(-1, v, "x") for v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").repartition(5)
    model = whitening.fit(table, components=8)
    got = {r["vec_id"]: r for r in whitening.whiten(table, model).collect()}
    want, explained, deviations = plain(good, 8)
    assert sorted(got) == list(range(len(good)))
    assert [int(got[i]["deviation"]) for i in range(len(good))] == deviations
    values = np.array([got[i]["whitened"] for i in range(len(good))])
    assert np.abs(values * np.sign((values * want).sum(axis=0)) - want).max() < 1e-8
    assert np.allclose(model.explained, explained, rtol=1e-9)
    assert np.abs(values.T @ values / len(good) - np.eye(8)).max() < 1e-9
    assert model.identity_error < 1e-9


def test_directions_without_variance_and_short_vectors(spark):
    rows = [(1, [1.0, 2.0, 2.0]), (2, [3.0, 2.0, 2.0]), (3, [5.0, 2.0, 2.0]), (4, [1e30, 2.0, 2.0]), (5, [1.0]), (6, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    flat = whitening.fit(table.where("vec_id <= 3"))
    assert np.allclose(flat.explained, [1, 0, 0]) and flat.centre.n == 3
    found = {r["vec_id"]: r["whitened"] for r in whitening.whiten(table.where("vec_id <= 3"), flat).collect()}
    assert np.allclose(np.abs(found[1]), [math.sqrt(1.5), 0, 0]) and found[2] == [0, 0, 0]
    assert whitening.whiten(table, whitening.fit(table)).count() == 6
    for alike in (table.where("vec_id = 1"), table.where("vec_id = 6"), table.where("false")):
        model = whitening.fit(alike)
        assert whitening.whiten(alike, model).count() == alike.count() and not model.explained.any()


def test_deviations_are_exact_for_any_number_of_vectors():
    n, rows = 10**10, np.array([[3, -(2**20)], [0, 0]])
    centre = whitening.Centre(n, np.array([5, 7]), np.array([n - 1, 1]))
    exact = [sum((n * int(x) - int(r)) ** 2 for x, r in zip(row, centre.rest, strict=True)) for row in rows]
    assert centre.deviations(rows) == exact
