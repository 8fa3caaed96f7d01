"""URL filters and fingerprints against plain Python versions. All addresses and texts are made up."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import fingerprints, url_filter

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("allow", "a.example.org", "/es/x"), ("block", "net", "/")]
BLOCKED = ["bad.com", "example.org"]


def test_a_cascade_answers_like_a_set(spark):
    """Every key of the universe gets its exact answer, whether few or most keys are listed."""
    for share in (0.01, 0.7):
        rng = random.Random(5)
        keys = {rng.getrandbits(63): rng.random() < share for _ in range(20_000)}
        table = spark.createDataFrame(list(keys.items()), "key bigint, listed boolean")
        cascade = url_filter.build_cascade(spark, table)
        assert len(cascade.levels) > 1
        assert cascade.contains(np.array(list(keys), np.uint64)).tolist() == list(keys.values())


def plain_verdict(url: str | None) -> tuple[str, str, str | None, str]:
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, tail = rest[:end].lower(), rest[end:]
    path = tail[: min([tail.find(c) for c in "?#" if c in tail], default=len(tail))]
    fitting = [r for r in RULES if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    if fitting:
        action, domain, prefix = max(fitting, key=lambda r: (len(r[1] + r[2]), len(r[1])))
        return host, path, domain + prefix, action
    return host, path, None, "block" if any(host == d or host.endswith("." + d) for d in BLOCKED) else "allow"


def test_pages_are_judged_like_by_hand(spark):
    hosts = ["example.org", "A.Example.ORG", "notexample.org", "x.net", "bad.com", "www.bad.com", "notbad.com", "org", ""]
    tails = ["", "/", "/es/", "/es/x/1", "/es", "?q=/es/", "#/es/", "/a?b://c.net/"]
    urls = [f"https://{h}{t}" for h, t in itertools.product(hosts, tails)] + [None, "", "no address", "bad.com/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    judged = url_filter.judge_urls(spark, pages, RULES, BLOCKED).collect()
    assert {r["page_id"]: tuple(r)[2:] for r in judged} == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert url_filter.judge_urls(spark, pages.limit(0), RULES, BLOCKED).count() == 0


def plain_likeness(a: str, b: str) -> float:
    """The cosine of two texts' counts of neighbouring words within a line."""
    counts = [Counter(p for line in t.split("\n") for p in itertools.pairwise(line.split(" "))) for t in (a, b)]
    sizes = [math.sqrt(sum(n * n for n in c.values())) for c in counts]
    return sum(n * counts[1][p] for p, n in counts[0].items()) / (sizes[0] * sizes[1])


def test_likeness_follows_shared_word_pairs(spark):
    rng = random.Random(2)
    lines = [" ".join(f"w{rng.randrange(5000)}" for _ in range(40)) for _ in range(40)]
    whole = "\n".join(lines)
    others = ["\n".join(lines[:k] + [line[::-1] for line in lines[k:]]) for k in (0, 10, 20, 30, 38)]
    shuffled = "\n".join(rng.sample(lines, len(lines)))
    table = spark.createDataFrame(list(enumerate([whole, shuffled, *others])), "doc_id int, text string")
    prints = dict(map(tuple, fingerprints.fingerprints(table, ["doc_id"]).collect()))
    rows = [(i, prints[0], vector) for i, vector in prints.items()]
    pairs = spark.createDataFrame(rows, "doc_id int, first array<bigint>, vector array<bigint>")
    found = {r[0]: r[1] for r in pairs.select("doc_id", fingerprints.likeness(F.col("first"), F.col("vector"))).collect()}
    assert found[1] == 1.0
    # 64 random projections estimate a cosine with a standard error of up to 1/8.
    assert all(abs(found[i + 2] - plain_likeness(whole, other)) < 0.4 for i, other in enumerate(others))
    assert found[6] > 0.85 and found[2] < 0.5
