"""Whitening vectors with an eigendecomposition that is built up row by row.

Each partition keeps the eigenpairs of the scatter of the rows it has seen. A further row
is a rank-one update of that scatter: its new eigenvalues are the roots of a secular
equation, and directions that the row does not touch, or that share an eigenvalue, are
deflated first. A batch of more rows than dimensions is first condensed to one row per
dimension with the same scatter. The spectra of two partitions are combined by updating one with each scaled
eigenvector of the other, sixteen partitions a task at a time. A last pass over all rows
projects the centred covariance onto the basis found and diagonalises it there
(Rayleigh-Ritz), which removes the rounding that the updates gathered.

Vectors are integers, so that counts and sums are exact and rows are centred without
cancellation. What reaches the driver is one matrix of dimensions by dimensions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import free_name, stored

FAN_IN = 16
TINY = 1e-15


class Model(NamedTuple):
    """What whitening needs to know of the rows it was fitted on."""

    n: int  # distinct vectors
    sums: np.ndarray  # exact per dimension, int64
    values: np.ndarray  # variances along the components, falling
    components: np.ndarray  # one unit vector per row
    trace: float  # total variance
    identity_error: float  # largest departure of the whitened covariance from the identity


def secular_roots(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Distances ``t[i] - values[i]`` of the roots t of 1 + sum(weights / (values - t)) = 0.

    ``values`` rise strictly and ``weights`` are positive, so root i lies between value i and
    the next one, and the last within the sum of weights above the last value. Each step
    fits a fraction with the two nearest poles and falls back to halving the interval.
    """
    k = len(values)
    if k == 1:
        return weights.copy()
    gaps = values[None, :] - values[:, None]  # poles as seen from value i
    high = np.append(np.diff(values), weights.sum())
    low = np.zeros(k)
    first = np.minimum(np.arange(k), k - 2)
    left = np.arange(k)[None, :] <= first[:, None]
    rows = np.arange(k)
    at = high / 2
    for _ in range(80):
        distance = gaps - at[:, None]
        terms = weights / distance
        slopes = terms / distance
        f = 1 + terms.sum(1)
        low, high = np.where(f < 0, at, low), np.where(f < 0, high, at)
        d1, d2 = distance[rows, first], distance[rows, first + 1]
        slope_left = np.where(left, slopes, 0).sum(1)
        slope = slopes.sum(1)
        a = (d1 + d2) * f - d1 * d2 * slope
        b = d1 * d2 * f
        c = f - d1 * slope_left - d2 * (slope - slope_left)
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        root[-1] = -root[-1]  # the last root lies beyond both of its poles
        step = np.where((a <= 0) == (root >= 0), (a - root) / (2 * c), 2 * b / (a + root))
        new = at + step
        new = np.where((new >= low) & (new <= high) & (new > 0), new, (low + high) / 2)
        if np.all(np.abs(new - at) <= 1e-12 * new) or np.all(high - low <= 1e-15 * high):
            return new
        at = new
    return at


def add_row(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of A + row row' from those of A; values rise, vectors are columns."""
    size = row @ row
    if size == 0:
        return values, vectors
    z = row @ vectors
    scale = max(values[-1], size)
    # Deflate equal values: turn their vectors so that one alone meets the row.
    starts = np.flatnonzero(np.append(True, np.diff(values) > TINY * 8 * scale))
    if len(starts) < len(values):
        vectors = vectors.copy()
        for low, high in zip(starts, np.append(starts[1:], len(values))):
            norm = np.sqrt(z[low:high] @ z[low:high])
            if high - low > 1 and norm > 0:
                mirror = z[low:high].copy()
                mirror[-1] += np.copysign(norm, mirror[-1])
                mirror /= np.sqrt(mirror @ mirror)
                own = vectors[:, low:high]
                vectors[:, low:high] = own - 2 * np.outer(own @ mirror, mirror)
                z[low : high - 1], z[high - 1] = 0, -np.copysign(norm, z[high - 1])
    # Deflate directions that the row does not touch.
    live = np.flatnonzero(z * z > (TINY * TINY) * size)
    old, weights = values[live], z[live] ** 2
    moved = secular_roots(old, weights)
    # Weights for which the roots are exact keep the new vectors orthogonal.
    apart = old[:, None] - old[None, :]
    to_roots = moved[None, :] - apart  # root j less value i
    others = apart.T + np.eye(len(live))
    ratios = np.abs(to_roots / others)
    exact = np.sqrt(np.exp(np.log(np.maximum(ratios, 1e-300)).sum(1)))
    turned = np.copysign(exact, z[live])[:, None] / np.where(to_roots == 0, 1e-300, -to_roots)
    turned /= np.sqrt((turned * turned).sum(0))
    values, vectors = values.copy(), vectors.copy()
    values[live] = old + moved
    vectors[:, live] = vectors[:, live] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _spectrum(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    return np.zeros(dimensions), np.eye(dimensions)


def _matrix(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def _centred(x: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """x less the mean: whole parts subtract exactly, so nothing cancels."""
    whole, rest = np.divmod(sums, n)
    return (x - whole).astype(float) - rest / n


def _combined(spark: SparkSession, parts: DataFrame, combine, name: str) -> np.ndarray:
    """Merge one array per partition (part, data) into one, ``FAN_IN`` of them in a task at a time."""

    def merge(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["part"].to_pylist(), table["data"].to_pylist()))
        merged = np.array(rows[0][1])
        for _, other in rows[1:]:
            merged = combine(merged, np.array(other))
        return pa.table({"part": pa.array([rows[0][0] // FAN_IN], pa.int64()), "data": pa.array([merged], pa.list_(pa.float64()))})

    parts = stored(spark, parts, name)
    last = parts.agg(F.max("part")).first()[0]
    while last:
        parts = stored(spark, parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(merge, parts.schema), name)
        last //= FAN_IN
    return np.array(parts.first()["data"])


def usable(vector: Column) -> Column:
    """The vector, or null if any entry is null."""
    return F.when(F.forall(vector, lambda c: c.isNotNull()), vector)


def fit(spark: SparkSession, vectors: DataFrame, column: str = "x", components: int = 16) -> Model | None:
    """Fit whitening on every distinct vector of an ``array<bigint>`` column.

    Equal vectors count once. Vectors that are null, empty or hold a null are skipped, and so
    are those of another length than most distinct ones (the longer one in a tie). Returns None
    without any vector. Directions without variance have no component, so there may be fewer
    than asked for.
    """
    rows = stored(spark, vectors.select(usable(F.col(column)).alias("x")).where("size(x) > 0").distinct(), "whitening-rows")
    common = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if common is None:
        return None
    d, n = common["d"], common["count"]
    rows = rows.where(F.size("x") == d)
    totals = rows.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s")).orderBy("i").collect()
    sums = np.array([r["s"] for r in totals], np.int64)

    def per_partition(start, step):
        """One array per partition, from all its centred rows."""

        def run(batches):
            state = start()
            for batch in batches:
                if batch.num_rows:
                    state = step(state, _centred(_matrix(batch.column(0), np.int64), sums, n))
            data = np.concatenate([np.ravel(a) for a in state])
            part = pa.array([TaskContext.get().partitionId()], pa.int64())
            yield pa.RecordBatch.from_arrays([part, pa.array([data], pa.list_(pa.float64()))], ["part", "data"])

        return rows.mapInArrow(run, "part bigint, data array<double>")

    def add_rows(state, block):
        # A block of many rows has the scatter of the d rows of its triangular factor.
        for row in np.linalg.qr(block, mode="r") if len(block) > d else block:
            state = add_row(*state, row)
        return state

    def add_spectrum(one, other):
        state = one[:d], one[d:].reshape(d, d)
        for value, vector in zip(other[:d], other[d:].reshape(d, d).T):
            if value > 0:
                state = add_row(*state, np.sqrt(value) * vector)
        return np.concatenate([np.ravel(a) for a in state])

    def covariance(basis):
        """The covariance of all rows in a basis given as columns."""
        k = basis.shape[1]
        add = lambda state, block: [state[0] + (y := block @ basis).T @ y]
        moments = per_partition(lambda: [np.zeros((k, k))], add)
        return _combined(spark, moments, np.add, "whitening-moments").reshape(k, k) / n

    found = _combined(spark, per_partition(lambda: _spectrum(d), add_rows), add_spectrum, "whitening-spectra")
    basis, upper = np.linalg.qr(found[d:].reshape(d, d)[:, ::-1])
    ritz = covariance(basis)
    values, turned = np.linalg.eigh((ritz + ritz.T) / 2)
    trace = float(np.trace(ritz))
    kept = [i for i in range(d - 1, -1, -1) if values[i] > 1e-12 * max(trace, 1e-300)][:components]
    values, basis = values[kept], (basis @ turned)[:, kept]
    basis = basis / np.sqrt((basis * basis).sum(0))
    white = covariance(basis / np.sqrt(values)) if kept else np.zeros((0, 0))
    error = float(np.abs(white - np.eye(len(kept))).max()) if kept else 0.0
    return Model(n, sums, values, basis.T.copy(), trace, error)


def whiten(spark: SparkSession, vectors: DataFrame, model: Model | None, column: str = "x", output: str = "whitened") -> DataFrame:
    """Add the whitened vector (``array<double>``) and ``deviation`` to every row.

    ``deviation`` is the exact sum over dimensions of (n * x - S) squared, for n fitted vectors
    with the sums S; it must fit 64 bits. Vectors that are null, hold a null or have another length, and all
    vectors without a model get nulls. Other columns stay; ones named like the new ones are replaced.
    """
    kept = vectors.drop(*[c for c in vectors.columns if c.lower() in (output.lower(), "deviation")])
    if model is None:
        return kept.withColumns({output: F.lit(None).cast("array<double>"), "deviation": F.lit(None).cast("bigint")})
    n, sums = model.n, model.sums
    project = model.components.T / np.sqrt(model.values)

    @F.pandas_udf("white array<double>, deviation bigint")
    def project_rows(column):
        out = pd.DataFrame({"white": [None] * len(column), "deviation": pd.array([None] * len(column), "Int64")})
        fits = np.array([x is not None and len(x) == len(sums) for x in column], bool)
        if fits.any():
            x = np.stack(column[fits].to_list()).astype(np.int64)
            white = _centred(x, sums, n) @ project
            spread = x * n - sums  # exact, as whole numbers wrap around and back
            out.loc[fits, "white"] = pd.Series(list(white), index=out.index[fits])
            out.loc[fits, "deviation"] = (spread * spread).sum(1)
        return out

    found = free_name(kept, "projected")
    rows = kept.withColumn(found, project_rows(usable(F.col(column))))
    return rows.withColumns({output: F.col(f"{found}.white"), "deviation": F.col(f"{found}.deviation")}).drop(found)
