"""The corpus pipeline on a small made-up corpus with copies, near copies and a benchmark leak."""

from __future__ import annotations

import gc
import random
import tracemalloc
import weakref

import numpy as np

import corpus_pipeline
from ledgerline.llm import language_id, pieces

WORDS = ["river", "stone", "amber", "quill", "lantern", "meadow", "copper", "violet", "harbor", "thistle", "ember", "willow"]


def page(seed: int, lines: int = 12) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(14)) for _ in range(lines)]


def test_one_whole_copy_of_each_document_is_packed(spark, scratch):
    item = "Which lantern stands by the copper harbor in the violet meadow? The amber lantern of the old willow."
    plain = {i: page(i) for i in range(60)}
    near = page(7)
    near[5] = near[5].replace("stone", "pebble").replace("river", "brook") + " changed"
    plain[8] = [" ".join(plain[8])]
    scattered = [plain[8][0].replace(plain[8][0].split()[30], "other", 1)]  # no line equal, most words alike
    own = ["A line that only this document has, of some length", *page(61)]
    docs = {**plain, 100: page(3), 101: near, 102: scattered, 103: [*page(62), item], 104: own, 105: None, 106: [""]}
    rows = [(i, None if t is None else "\n".join(t), "en", "made-up", 0) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    kept = {r["doc_id"] for r in packed}
    assert kept - {8, 102} == {*range(60), 104} - {8} and len(kept & {8, 102}) == 1
    assert all(r["doc_tokens"] > 100 for r in packed)


def test_scoring_takes_little_memory_beside_the_texts():
    grams = np.array([[ord(c) for c in "abcde"], [ord(c) for c in "bcdea"]], np.uint32)
    models = language_id.build({"en": (grams, np.array([3, 2])), "fr": (grams[:1], np.array([1]))}, 5)
    texts = ["abcde" * 100_000, "edcba" * 100_000]
    tracemalloc.start()
    models.entropies(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30_000_000


def test_an_encoder_goes_with_its_tokenizer():
    shared = pieces.SharedTokenizer(pieces.read_tokenizer(pieces.tokenizer_file("byte_bpe_50k.json")))
    assert shared.encode is shared.encode  # one table of pieces serves all tasks of a worker
    kept = weakref.ref(shared.encode)
    del shared
    gc.collect()
    assert kept() is None
