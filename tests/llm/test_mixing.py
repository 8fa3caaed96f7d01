"""Mixing sources: targets against a plain loop, and what the mix takes of every document."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import mixing

DOCS = "doc_id bigint, source string, text string, target string, weight int"
WEIGHTS = {"big": 1, "mid": 2, "small": 5, "tiny": 9, "empty": 3, None: 1}


def rows() -> list[tuple]:
    """Made-up documents: one source holds most words, one none, and some have no source or id."""
    sizes = {"big": [90] * 60, "mid": [7, 0, 300, 41, 41], "small": [13, 20, 8], "tiny": [2], "empty": [0, 0], None: [50, 1, 30]}
    out, i = [], 0
    for source, own in sizes.items():
        for n in own:
            out.append((i, source, "\n".join(f"w{k}" for k in range(n)) + " ", "x", 1))
            i += 1
    return [*out, (None, "mid", "no id here", "x", 1), (None, "mid", "no id here", "x", 1), (i, "mid", None, "x", 1), (i + 1, "unweighted", "a b", "x", 1)]


def plain_targets(sizes: dict, weights: dict, cap: float) -> dict:
    target, free, left = {}, set(sizes), sum(sizes.values())
    while free:
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s for s in free if share[s] > cap * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = cap * sizes[s]
        free, left = free - over, left - sum(cap * sizes[s] for s in over)
    return target


@pytest.fixture(scope="module")
def mixed(spark):
    docs = spark.createDataFrame(rows(), DOCS).withColumn("size", mixing.words(F.col("text")))
    weights = spark.createDataFrame(list(WEIGHTS.items()), "source string, weight int")
    return mixing.mix(spark, docs, weights, max_epochs=3, seed=4)


def test_targets_and_taken_words(spark, mixed):
    got = mixed.collect()
    assert len(got) == len(rows()) - 1 and {"text", "weight", "target"} <= set(mixed.columns)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        assert 0 <= r["taken"] <= 3 * r["size"]
        assert r["size"] == 0 or r["taken"] // r["size"] == r["repeats"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    expected = plain_targets(sizes, WEIGHTS, 3)
    assert target == pytest.approx(expected) and sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert target["tiny"] == 6 and target["empty"] == 0  # clamped
    assert all(abs(taken[s] - target[s]) <= 2 for s in sizes), (dict(taken), target)


def test_reruns_agree_and_seeds_differ(spark, mixed):
    docs = spark.createDataFrame(rows(), DOCS).withColumn("size", mixing.words(F.col("text")))
    weights = spark.createDataFrame(list(WEIGHTS.items()), "source string, weight int")
    key = lambda frame: sorted(map(str, frame.select("doc_id", "taken").collect()))
    assert key(mixing.mix(spark, docs.repartition(7), weights, 3, seed=4)) == key(mixed)
    assert key(mixing.mix(spark, docs, weights, 3, seed=5)) != key(mixed)


def test_copies_hold_the_words_taken(mixed):
    copies = mixing.copies(mixed).withColumn("words", mixing.words(F.col("text")))
    found = {r["source"]: r["n"] for r in copies.groupBy("source").agg(F.sum("words").alias("n")).collect()}
    wanted = {r["source"]: r["n"] for r in mixed.where("taken > 0").groupBy("source").agg(F.sum("taken").alias("n")).collect()}
    assert found == wanted
    cut = copies.where("words < size").first()
    assert dict(zip(mixed.columns, cut))["doc_id"] is None or cut["text"] == "\n".join(f"w{k}" for k in range(cut["words"]))


def test_nothing_to_mix(spark):
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    none = spark.createDataFrame([], DOCS).withColumn("size", F.lit(0))
    assert mixing.mix(spark, none, weights).count() == 0
    blank = spark.createDataFrame([(1, "a", None, "", 0)], DOCS).withColumn("size", F.lit(None).cast("int"))
    assert [r["taken"] for r in mixing.mix(spark, blank, weights).collect()] == [0]
