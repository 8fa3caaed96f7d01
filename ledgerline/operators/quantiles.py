"""Exact quantiles of very large groups in two scans.

A first scan sketches every group's values and brackets each wanted quantile between two of
them. A second scan counts values inside the brackets one by one, and all others only by the side
on which they lie. What is ranked is thus a thin slice of the values, with repeats merged, and
the result is exact: a bracket that missed its quantile is noticed and widened to all values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.operators.joins import stored


def exact_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, probabilities: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Linearly interpolated quantiles per group (position p*(n-1), 0-based) of the non-NULL values.

    Returns one row per group with one double column ``q_<i>`` per probability, and ``_n``.
    ``accuracy`` sets the width of the brackets, never the result.
    """
    found = _bracketed(df, groups, value, probabilities, accuracy, 5 / accuracy)
    missed = reduce(lambda a, b: a | b, [F.col(f"q_{i}").isNull() for i in range(len(probabilities))])
    return found if found.filter(missed).isEmpty() else _bracketed(df, groups, value, probabilities, accuracy, 1)


def _bracketed(df: DataFrame, groups: Sequence[str], value: str, probabilities: Sequence[float], accuracy: int, margin: float) -> DataFrame:
    """The quantiles, NULL where one lies outside its bracket of ``margin`` to either side."""
    g, k = list(groups), len(probabilities)
    rows = df.where(F.col(value).isNotNull()).select(*g, F.col(value).alias("_v"))
    edges = [max(0.0, p - margin) for p in probabilities] + [min(1.0, p + margin) for p in probabilities]
    sketched = rows.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", edges, accuracy).alias("_e"))
    brackets = stored(sketched.select(*[F.col(c).alias(f"_b{c}") for c in g], "_n", "_e"), "quantile-brackets")

    v, low, high = F.col("_v"), [F.col("_e")[i] for i in range(k)], [F.col("_e")[k + i] for i in range(k)]
    passed = reduce(lambda a, b: a + b, [(v >= a).cast("int") + (v > b).cast("int") for a, b in zip(low, high)])
    inside = reduce(lambda a, b: a | b, [v.between(a, b) for a, b in zip(low, high)])
    counted = rows.join(brackets, [F.col(c).eqNullSafe(F.col(f"_b{c}")) for c in g])
    counted = counted.groupBy(*g, "_n", passed.alias("_side"), F.when(inside, v).alias("_at")).agg(F.count(F.lit(1)).alias("_count"))
    upto = F.sum("_count").over(Window.partitionBy(*g).orderBy("_side", "_at").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counted.withColumn("_upto", upto)

    picks = []
    for i, p in enumerate(probabilities):
        position = F.lit(float(p)) * (F.col("_n") - 1)
        for name, rank in (("lo", F.floor(position)), ("hi", F.ceil(position))):
            holds = (F.col("_upto") - F.col("_count") <= rank) & (rank < F.col("_upto"))
            picks.append(F.max(F.when(holds, F.col("_at").cast("double"))).alias(f"_{name}{i}"))
    between = [
        (F.col(f"_lo{i}") + (F.lit(float(p)) * (F.col("_n") - 1) - F.floor(F.lit(float(p)) * (F.col("_n") - 1))) * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q_{i}")
        for i, p in enumerate(probabilities)
    ]
    return stored(ranked.groupBy(*g, "_n").agg(*picks).select(*g, "_n", *between), "quantiles")
