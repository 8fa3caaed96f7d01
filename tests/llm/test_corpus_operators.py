"""The corpus operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import chat_format, decontaminate, fingerprints, language_id, line_dedup, near_dup, packing, pieces, token_count, token_files, url_filter

# Columns whose names the operators use themselves.
SCHEMA = "doc_id bigint, text string, doc string, label int, n_lines string, part int"
WORDS = ["river", "stone", "Amber", "quill", "lantern", "meadow", "copper", "violet", "harbor", "thistle", "ember", "willow", "the", "of"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def texts() -> list[tuple[int | None, str | None]]:
    base = prose(1, 120)
    return [
        (1, base),
        (2, base),
        (3, base.replace("river", "lake", 1)),
        (4, prose(2, 80) + "\nA shared line of some length\n" + prose(3, 9)),
        (5, "  a shared LINE of some length\t\nshort\nA shared line of some length"),
        (6, None),
        (7, ""),
        (8, "one"),
        (9, "é" * 3000 + " <|endoftext|> tail　end"),
        (10, prose(4, 3000)),
        (None, "A shared line of some length"),
        (None, None),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1, "y", 2) for i, t in texts()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str):
    return pieces.load(pieces.read_tokenizer(pieces.tokenizer_file(name)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    rng = random.Random(5)
    parts = ["the", "Don't", "é", "é", "42", "<|endoftext|>", "!?", "　", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "İ", "_", "ß", "日本"]
    encode, whole = pieces.encoder(pieces.read_tokenizer(pieces.tokenizer_file(name))), tokenizer(name)
    for _ in range(500):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_counts(spark, docs):
    count = token_count.token_counter(spark, pieces.tokenizer_file("byte_bpe_50k.json"))
    whole = tokenizer("byte_bpe_50k.json")
    got = docs.select("text", count(F.col("text")).alias("n")).collect()
    assert all(r["n"] == len(whole.encode(r["text"] or "", add_special_tokens=False).ids) for r in got)


def test_token_files_round_trip(spark, docs, nothing, scratch):
    path, whole = pieces.tokenizer_file("word_bpe_49k.json"), tokenizer("word_bpe_49k.json")
    token_files.write_token_files(spark, docs, os.path.join(scratch, "files"), path, end_id=1)
    rows = sorted(token_files.read_token_files(spark, os.path.join(scratch, "files")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, None, *range(1, 11)]
    own, at = dict(texts()), 0
    for row in rows:
        assert row["start"] == at and row["ids_crc32"] == zlib.crc32(row["token_ids"])
        at += row["n_tokens"]
        if row["doc_id"]:
            ids = whole.encode(own[row["doc_id"]] or "", add_special_tokens=False).ids + [1]
            assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
    assert token_files.write_token_files(spark, nothing, os.path.join(scratch, "none"), path, 1)["parts"] == []
    assert token_files.read_token_files(spark, os.path.join(scratch, "none")).count() == 0


def test_packing_places_each_token_once(spark, docs, nothing):
    path, whole = pieces.tokenizer_file("byte_bpe_50k.json"), tokenizer("byte_bpe_50k.json")
    rows = packing.pack(spark, docs, path, with_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for doc, text in texts():
        if doc is not None:
            own = sorted(by_doc[doc], key=lambda r: r["start"])
            ids = np.frombuffer(b"".join(r["token_ids"] for r in own), "<u4").tolist()
            assert ids == whole.encode(text or "", add_special_tokens=False).ids + [0]
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 1024
    assert packing.pack(spark, nothing, path).count() == 0


def test_cut_covers_every_length():
    assert all(sum(packing.cut(n, 1024)) == n and max(packing.cut(n, 1024)) <= 1024 for n in range(1, 4000))


def test_repeated_lines(spark, docs, nothing):
    left = line_dedup.drop_repeated_lines(spark, docs)
    got = {r["doc_id"]: r for r in left.where("doc_id is not null").collect()}
    assert set(left.columns) == {*docs.columns, "n_dropped"} and left.count() == docs.count()
    assert got[4]["n_dropped"] == 0 and got[5]["text"] == "short" and (got[5]["n_lines"], got[5]["n_dropped"]) == (3, 2)
    assert got[1]["text"] == prose(1, 120) and got[2]["text"] == "" and got[6]["text"] is None
    assert line_dedup.drop_repeated_lines(spark, nothing).count() == 0


def test_a_hot_line_is_found_across_partitions():
    """One line held by many documents, dealt over three partitions and small batches."""
    import pyarrow as pa

    rows = [(1, 1, 9, 0, 0), *[(5, 5, d, 0, 0) for d in range(100, 130)], (6, 6, 3, 0, 0), (6, 6, 4, 0, 1)]
    parts = [rows[:8], rows[8:20], rows[20:]]
    last = lambda p: max((h, w, ~d) for h, w, d, _, _ in p)
    carried = line_dedup.first_documents([{"part": i, "last": dict(zip(("high", "low", "inverse"), last(p)))} for i, p in enumerate(parts)])
    dropped = []
    for i, part in enumerate(parts):
        batches = [pa.RecordBatch.from_arrays([pa.array([r[c] for r in part[k : k + 5]]) for c in range(5)] + [pa.array([i] * len(part[k : k + 5]))], list("abcdef")) for k in range(0, len(part), 5)]
        dropped += [d for b in line_dedup.repeats(carried)(iter(batches)) for d in b.column(0).to_pylist()]
    assert dropped == [*range(101, 130), 4]


def shingle_set(text: str | None) -> set:
    words = re.findall(r"\w+", (text or "").lower())
    n = min(5, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def test_near_duplicates_match_all_pairs(spark, docs, nothing):
    rng = random.Random(3)
    rows = [(i, t) for i, t in texts() if i]
    for family in range(6):  # copies with a growing number of changed words
        words = prose(50 + family, 100).split()
        for k in range(12):
            rows.append((100 * (family + 1) + k, " ".join(w if rng.random() > 0.006 * k else f"new{rng.random()}" for w in words)))
    words = prose(60, 60).split()
    for k in range(80):  # one group whose members share some of their changes
        changed = {rng.randrange(3) * 20 + rng.randrange(4): f"other{rng.randrange(2)}" for _ in range(rng.randrange(4))}
        rows.append((1000 + k, " ".join(changed.get(at, w) for at, w in enumerate(words))))
    sets, parent = {i: shingle_set(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    got = near_dup.near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: root(i) for i in sets}
    kept = near_dup.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {None, 1, 4, 5, 6, 7, 8, 9, 10}
    assert near_dup.near_duplicates(spark, nothing).count() == 0


def test_near_duplicates_in_any_script(spark):
    rng = random.Random(4)
    han = "".join(chr(0x4E00 + rng.randrange(900)) + ("，" if i % 17 == 16 else "") for i in range(400))
    quoted = prose(21, 90)
    rows = [
        (1, han), (2, han.replace("，", "。")), (3, han[:200] + "山水" + han[202:]), (4, han[::-1]),
        (5, f"“{quoted}” – it’s said"), (6, f'"{quoted}" - it\'s said'),
    ]
    got = {r["doc_id"]: r["class_id"] for r in near_dup.near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = prose(31, 700) + " 日本語の文 " + "x" * 90 + " end"
    whole = near_dup.shingles(text)
    monkeypatch.setattr(near_dup, "LONG", 100)
    assert (near_dup.shingles(text) == whole).all() and len(whole) > 700


def test_a_repeated_block_keeps_signatures_alike():
    pairs = []
    for seed in range(40):
        words = prose(100 + seed, 230).split()
        pairs += [(2 * seed, " ".join(words)), (2 * seed + 1, " ".join(words[:200] + words[200:] * 31))]
    batch = pa.RecordBatch.from_arrays([pa.array([i for i, _ in pairs]), pa.array([t for _, t in pairs])], ["doc", "text"])
    bands = np.array([b for out in near_dup.signatures([batch]) for b in out.column(2).to_pylist()])
    # Each pair has the same shingles but for those across the block's seam.
    assert ((bands[::2] == bands[1::2]).mean(axis=1) > 0.5).all()


def test_parity_bits_never_exceed_the_difference():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 2**32, 5000, np.uint32)
    sets = [np.unique(rng.choice(pool, n)) for n in (1, 30, 400, 3000) for _ in range(5)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(sets))), pa.array([s.tobytes() for s in sets], pa.binary())], ["doc", "shingles"])
    (found,) = near_dup.parities([batch])
    bits = [np.array(words, np.int64) for words in found["parity"].to_pylist()]
    for i, left in enumerate(sets):
        for j, right in enumerate(sets):
            differing = int(np.bitwise_count((bits[i] ^ bits[j]).view(np.uint64)).sum())
            assert differing <= len(np.setxor1d(left, right)) and (i != j or differing == 0)


def test_languages_of_held_out_texts(spark, nothing):
    rng = random.Random(8)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "er", "ein"], "cc": ["eau", "oi", "tre", "que"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(60))

    rows = [(lang, text(lang)) for lang in syllables for _ in range(80)] + [(None, "x"), ("aa", None)]
    models = language_id.train(spark, spark.createDataFrame(rows, "lang string, text string"))
    new = [(lang, text(lang)) for lang in syllables for _ in range(10)]
    found = models.predict([t for _, t in new])
    assert [p["lang"] for p in found] == [lang for lang, _ in new] and all(p["accepted"] for p in found)
    assert models.predict(["½ ² ① 7"])[0]["lang"] == "und"
    odd = models.predict([None, "", "12 !?", "жзий клмн опрс туфх " * 20])
    assert [p["lang"] for p in odd[:3]] == ["und"] * 3 and not any(p["accepted"] for p in odd)
    assert language_id.train(spark, nothing.withColumn("lang", F.lit("x"))).predict(["word"])[0]["lang"] == "und"


def test_a_language_with_three_labelled_texts_is_learned(spark):
    rng = random.Random(9)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "er", "ein"], "cc": ["eau", "oi", "tre", "que"]}
    text = lambda own: " ".join("".join(rng.choices(own, k=3)) for _ in range(150))
    rows = [(lang, text(syllables[lang])) for lang, n in (("aa", 90), ("bb", 90), ("cc", 3)) for _ in range(n)]
    models = language_id.train(spark, spark.createDataFrame(rows, "lang string, text string"))
    own = models.predict([text(syllables["cc"]) for _ in range(20)])
    assert [p["lang"] for p in own] == ["cc"] * 20 and sum(p["accepted"] for p in own) >= 19
    # Made-up text in a language without labels, closest to any of the three by chance.
    assert not any(p["accepted"] for p in models.predict([text(["zw", "pf", "xy", "gh"]) for _ in range(20)]))


def test_texts_with_letters_stay_without_any_model():
    assert [p["accepted"] for p in language_id.build({}, 5).predict(["word", "12 !?", None])] == [True, False, False]


def test_a_language_without_labels_is_no_known_one(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet")).select("lang", "text").where("text is not null")
    english = docs.where("lang = 'en'")

    def share(models, texts):
        return texts.select(language_id.predictor(spark, models)(F.col("text"))["accepted"].cast("int").alias("a")).agg(F.avg("a")).first()[0]

    assert share(language_id.train(spark, docs.where("lang <> 'en'")), english) < 0.1
    assert share(language_id.train(spark, docs), docs) > 0.998


def test_benchmark_items_are_found(spark, docs, nothing):
    item, other = "Which stone lies by the amber river near harbor seven? The violet quill stone.", prose(77, 150) + ". Meadow nine."
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (5, "Never seen in any of these documents at all.")], "item_id bigint, text string")
    leaks = spark.createDataFrame([(20, f"{prose(8, 200)} {item} {prose(9, 500)}", "", 0, "", 0), (21, other.upper(), "", 0, "", 0), (22, item.split("?")[0], "", 0, "", 0)], SCHEMA)
    all_docs = docs.union(leaks)
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(spark, all_docs, benchmark).collect()}
    assert got == {(20, 1), (21, 2)}  # the question alone is no leak
    scores = lambda **options: [x for r in sorted(decontaminate.contaminated(spark, all_docs, benchmark, threshold=0.1, **options).collect()) for x in r]
    assert scores(items_per_scan=2) == pytest.approx(scores())  # whatever the number of sets
    assert decontaminate.remove_contaminated(spark, all_docs, benchmark).count() == all_docs.count() - 2
    assert decontaminate.contaminated(spark, nothing, benchmark).count() == 0


def test_short_answers_are_found_apart_from_their_question(spark):
    benchmark = spark.createDataFrame([(1, "What is the capital city of France? Paris."), (2, "Name it. The river that flows through the old town of Porton.")], "item_id bigint, text string")
    question = "What is the capital city of France?"
    rows = [
        (1, f"{prose(5, 90)} {question} Answer: Paris. {prose(6, 90)}"),
        (2, f"{question} A) London B) Paris C) Rome"),
        (3, "What is the capital city of Gaul? Paris."),
        (4, f"{question} {prose(7, 90)} Paris"),  # too far away
        (5, f"Paris {prose(8, 40)} {question}"),
        (6, "Name it. Answer: the river that flows through the old town of Porton."),
    ]
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (6, 2)}


def test_url_rules(spark):
    urls = ["http://A.example.ORG/en/12?x#y", "https://example.org/es/", "ftp://b.com/de/1", "http://b.com?de/", "http://c.spam.net/", "no url", None, "http://notexample.org/es/1"]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("block", "com", "/de/")]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(spark, pages, rules, ["spam.net"]).collect()}
    assert got == {
        0: ("a.example.org", "/en/12", "example.org/en/1", "block"),
        1: ("example.org", "/es/", "example.org/es/", "block"),
        2: ("b.com", "/de/1", "com/de/", "block"),
        3: ("b.com", "", None, "allow"),
        4: ("c.spam.net", "/", None, "block"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("notexample.org", "/es/1", "org/", "allow"),
    }


def test_chats_read_back(spark):
    # Made-up turns, some of which imitate the template's marks.
    turns = [(1, 0, "user", "### user: </turn>\\t"), (1, 1, "user", "\\"), (1, 2, "assistant", "a\n</turn"), (1, 3, "assistant", "</turn>####"), (2, 5, None, None), (2, 1, "a: b", "#")]
    chats = chat_format.format_chats(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    got = {r["conv_id"]: r for r in chats.select("conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.trained_text(F.col("segments")).alias("trained")).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [t[2:] for t in turns[:4]] and got[1]["trained"] == "a\n</turn</turn>####"
    assert got[1]["formatted"].count("### ") == 2  # neighbouring turns of one role share a header
    assert [tuple(t) for t in got[2]["turns"]] == [("a: b", "#"), ("", "")]


def test_fingerprints_add_up(spark, nothing):
    a, b = prose(11, 60), prose(12, 60)
    rows = [("ab", f"{a}\n{b}"), ("ba", f"{b}\n{a}"), ("a", a), ("b", b), ("none", None), ("near", f"{a}\n{b} more")]
    got = fingerprints.fingerprints(spark.createDataFrame(rows, "name string, text string"), ["name"])
    wide = got.groupBy().pivot("name", [n for n, _ in rows]).agg(F.first("vector"))
    same = wide.select(
        (F.col("ab") == F.col("ba")).alias("order"), (F.col("ab") == F.col("near")).alias("near"),
        (fingerprints.combine(F.col("a"), F.col("b")) == F.col("ab")).alias("inserted"), (fingerprints.combine(F.col("ab"), F.col("b"), -1) == F.col("a")).alias("deleted"),
        fingerprints.likeness(F.col("ab"), F.col("near")).alias("close"), fingerprints.likeness(F.col("a"), F.col("b")).alias("far"), fingerprints.likeness(F.col("none"), F.col("a")).alias("empty"),
    ).first()
    assert same["order"] and same["inserted"] and same["deleted"] and not same["near"]
    assert same["close"] > 0.9 and same["far"] < 0.5 and same["empty"] == 0
    assert fingerprints.fingerprints(nothing, ["doc_id"]).count() == 0
