"""URL filtering with cascades of Bloom filters: exact answers without a join.

All keys that the corpus can ask for are known beforehand: for each URL, its host and every
parent domain with the path prefixes that some rule has. A cascade encodes the listed keys
in a first filter, the other keys that the filter wrongly lets through in a second, the
listed keys that the second wrongly holds in a third, and so on until nothing is wrong. A
key's answer is the parity of the first filter that does not hold it, which is exact for every
key of that universe.

The first filter's error is the share of listed keys in the universe, so a cascade takes
about 1.44 log2(universe / listed) bits per listed key: the list, which the caller holds in
memory, bounds what is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bloom import Bloom, build_bloom
from ledgerline.llm.common import free_name, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Cascade:
    """Alternating filters: even ones hold listed keys, odd ones keys that are not listed."""

    def __init__(self, levels: list[Bloom]):
        self.levels = levels

    def contains(self, keys: np.ndarray) -> np.ndarray:
        listed = np.zeros(len(keys), bool)
        left = np.arange(len(keys))
        for level in self.levels:
            left = left[level.contains(keys[left])]
            listed[left] = ~listed[left]
        return listed


def build_cascade(spark: SparkSession, keys: DataFrame) -> Cascade:
    """The cascade over ``keys``: (key bigint, listed boolean), each key of the universe once."""
    listed, others = keys.where("listed"), keys.where("not listed")
    n_listed, n_others = listed.count(), others.count()
    levels: list[Bloom] = []
    inside, n_inside, outside = listed.select("key"), n_listed, others.select("key")
    while n_inside:
        error = min(0.5, max(1e-12, n_listed / max(1, n_others))) if not levels else 0.5
        level = build_bloom(inside, n_inside, error, seed=len(levels))
        levels.append(level)
        shared = spark.sparkContext.broadcast(level)

        def let_through(batches, shared=shared):
            for batch in batches:
                yield batch.filter(pa.array(shared.value.contains(batch.column(0).to_numpy().view(np.uint64))))

        wrong = stored(spark, outside.mapInArrow(let_through, "key bigint"), "cascade-errors")
        inside, outside, n_inside = wrong, inside, wrong.count()
    return Cascade(levels)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path after the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def parents(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[tuple[str, str, str]], blocked_domains: Sequence[str] = (), url_column: str = "url") -> DataFrame:
    """The pages with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` are (action, host, path). A rule fits its host and all subdomains where the URL's
    path starts with the rule's; the longest rule wins, and of two as long the one with the
    longer host. Without a rule, a page is blocked when its host lies in a blocked domain,
    else allowed. A null URL or one without ``://`` has an empty host and path and is allowed
    unless a rule says otherwise. Input columns named like one of the four results are replaced.
    """
    of_rule = {host + path: (action, host) for action, host, path in sorted(rules, key=lambda r: len(r[1]))}
    widths = sorted({len(path) for _, _, path in rules})
    keep = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    url = F.col(url_column)
    asked, found = free_name(pages, "asked_keys"), free_name(pages, "found_keys")
    # A domain on its own is asked for with a space in front, which no host-and-path key has.
    domains = parents(F.col("host"))
    prefixes = F.filter(F.array(*[F.substring("path", 1, w) for w in widths]), lambda p: F.char_length(p) > 0) if widths else F.array().cast("array<string>")
    if 0 in widths:
        prefixes = F.concat(F.array(F.lit("")), prefixes)
    keys = F.array_distinct(F.concat(F.flatten(F.transform(domains, lambda d: F.transform(prefixes, lambda p: F.concat(d, p)))), F.transform(domains, lambda d: F.concat(F.lit(" "), d))))
    judged = pages.withColumns({"host": host_of(url), "path": path_of(url)}).withColumn(asked, keys)

    listed = [*of_rule, *(f" {d}" for d in blocked_domains)]
    universe = judged.select(F.explode(asked).alias("text")).distinct().select("text", F.lit(False).alias("listed"))
    if listed:
        universe = universe.union(spark.createDataFrame([(k, True) for k in listed], "text string, listed boolean"))
    universe = stored(spark, universe.groupBy(F.xxhash64("text").alias("key")).agg(F.max("listed").alias("listed")), "url-keys")
    shared = spark.sparkContext.broadcast(build_cascade(spark, universe))

    @F.arrow_udf("array<boolean>")
    def is_listed(hashes: pa.Array) -> pa.Array:
        answers = shared.value.contains(hashes.flatten().to_numpy().view(np.uint64))
        sizes = np.array([len(x) if x is not None else 0 for x in hashes.to_pylist()])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(answers))

    judged = judged.withColumn(found, is_listed(F.transform(asked, lambda k: F.xxhash64(k))))
    hits = F.filter(F.arrays_zip(F.col(asked).alias("key"), F.col(found).alias("listed")), lambda x: x["listed"])
    hits = F.transform(hits, lambda x: x["key"])
    fitting = F.filter(hits, lambda k: ~k.startswith(" "))
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.char_length(k).alias("size"), F.instr(k, "/").alias("host"), k.alias("rule"))))
    judged = judged.withColumn("rule", longest["rule"])
    blocked = F.exists(hits, lambda k: k.startswith(" "))
    block_rules = [k for k, (action, _) in of_rule.items() if action == "block"]
    verdict = F.when(F.col("rule").isNotNull(), F.when(F.col("rule").isin(block_rules), "block").otherwise("allow")).otherwise(F.when(blocked, "block").otherwise("allow"))
    return judged.select(*keep, "host", "path", "rule", verdict.alias("verdict"))
