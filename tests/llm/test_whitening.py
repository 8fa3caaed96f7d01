"""Whitening against a plain eigendecomposition of all distinct vectors."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import whitening


def test_rank_one_updates_keep_the_spectrum():
    rng = np.random.default_rng(1)
    for d in (1, 2, 7, 40):
        rows = np.round(rng.normal(size=(150, d)) * np.linspace(1, 9, d))
        rows[:, -1] = rows[:, 0]  # a direction without variance
        rows[20:30], rows[40] = rows[3], 0
        values, vectors = np.zeros(d), np.eye(d)
        for row in rows:
            values, vectors = whitening.add_row(values, vectors, row)
        scatter = rows.T @ rows
        assert np.abs(values - np.linalg.eigvalsh(scatter)).max() < 1e-11 * values[-1]
        assert np.abs(vectors.T @ vectors - np.eye(d)).max() < 1e-11
        assert np.abs((vectors * values) @ vectors.T - scatter).max() < 1e-11 * values[-1]


def test_secular_roots_lie_between_the_poles():
    values, weights = np.array([1.0, 1.0 + 1e-9, 5.0]), np.array([2.0, 1e-12, 3.0])
    roots = values + whitening.secular_roots(values, weights)
    assert values[0] < roots[0] <= values[1] < roots[1] < values[2] < roots[2] < values[2] + weights.sum()


@pytest.mark.parametrize("partitions", [3, 40])
def test_whitened_vectors(spark, partitions):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    rows = [(i, v.tolist(), 0, "d") for i, v in enumerate(x)]
    rows += [(900 + i, x[0].tolist(), 0, "d") for i in range(300)]  # repeated rows count once
    odd = [(2000, None, 0, "d"), (2001, [], 0, "d"), (2002, [1, 2], 0, "d"), (2003, [1, None, 3, 4, 5, 6], 0, "d")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, x array<bigint>, deviation int, projected string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        model = whitening.fit(spark, frame, components=4)
        got = {r["vec_id"]: r for r in whitening.whiten(spark, frame, model).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = (n * distinct - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert model.n == n and (model.sums == sums).all() and model.identity_error < 1e-9
    assert model.values == pytest.approx(values[::-1][:4], rel=1e-10) and model.trace == pytest.approx(values.sum())
    wanted = (n * x - sums) / n @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([got[i]["whitened"] for i in range(len(x))])
    assert np.abs(found * np.sign((found * wanted).sum(0)) - wanted).max() < 1e-8
    assert [got[i]["deviation"] for i in range(len(x))] == ((n * x - sums) ** 2).sum(1).tolist()
    assert all(got[i]["whitened"] is None and got[i]["deviation"] is None for i in range(2000, 2004))
    assert got[0]["projected"] == "d" and got[900]["whitened"] == got[0]["whitened"]


def test_tables_without_variance(spark):
    schema = "x array<bigint>"
    assert whitening.fit(spark, spark.createDataFrame([], schema)) is None
    assert whitening.fit(spark, spark.createDataFrame([(None,), ([],)], schema)) is None
    same = spark.createDataFrame([([3, 4],)] * 5, schema)
    model = whitening.fit(spark, same)
    assert model.n == 1 and len(model.values) == 0
    assert [r["whitened"] for r in whitening.whiten(spark, same, model).collect()] == [[]] * 5
    assert [r["whitened"] for r in whitening.whiten(spark, same, None).collect()] == [None] * 5
