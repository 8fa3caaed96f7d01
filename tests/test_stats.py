"""Statistics: tests against closed forms, correlation edge cases, quantiles, medians."""

from __future__ import annotations

import math

import pytest
from ledgerline.operators import cleaning
from ledgerline.operators.quantiles import exact_quantiles


def groups(spark, data):
    return spark.createDataFrame([(g, float(v)) for g, vs in data.items() for v in vs], "region string, sales double")


def _pearson(x, y):
    n = len(x)
    mx, my = sum(x) / n, sum(y) / n
    sxy = sum((a - mx) * (b - my) for a, b in zip(x, y))
    sxx = sum((a - mx) ** 2 for a in x)
    syy = sum((b - my) ** 2 for b in y)
    return sxy / math.sqrt(sxx * syy)


def test_exact_quantiles_interpolate(spark):
    data = [("x", float(v)) for v in [1, 2, 3, 4]] + [("y", 7.0)] + [("z", float(v)) for v in range(1, 1001)]
    df = spark.createDataFrame(data, "g string, v double")
    q = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    assert (q["x"]["q_0"], q["x"]["q_1"], q["x"]["q_2"]) == (1.75, 2.5, 3.25)
    assert (q["y"]["q_0"], q["y"]["q_1"]) == (7.0, 7.0)
    assert q["z"]["q_1"] == 500.5 and q["z"]["_n"] == 1000


def test_quantiles_do_not_depend_on_partitioning(spark):
    data = [("g", float(v % 37)) for v in range(500)]
    a = exact_quantiles(spark.createDataFrame(data, "g string, v double"), ["g"], "v", [0.1, 0.5, 0.9]).first()
    b = exact_quantiles(
        spark.createDataFrame(data, "g string, v double").repartition(7), ["g"], "v", [0.1, 0.5, 0.9]
    ).first()
    assert a == b


def test_median_fill(spark):
    df = spark.createDataFrame(
        [(1, 0.01, None), (2, 0.02, None), (3, None, None)], "row_id int, m double, empty double"
    )
    got = {r["row_id"]: (r["m"], r["empty"]) for r in cleaning.impute_median(df, ["m", "empty"]).collect()}
    assert got[3][0] == pytest.approx(0.015)
    assert got[1] == (0.01, None) and got[3][1] is None


def test_null_audit_and_profile(spark):
    df = spark.createDataFrame([(1, None), (None, "x"), (3, "y")], "a int, b string")
    audit = {r["column_name"]: r["null_count"] for r in cleaning.null_audit(df).collect()}
    assert audit == {"a": 1, "b": 1, "*": 2}
    prof = [tuple(r) for r in cleaning.profile_table(df).collect()]
    assert prof == [(1, "a", "int", 2), (2, "b", "string", 2)]
