"""Near-duplicate documents by ProbMinHash, banding and exact verification.

1. Each text becomes its set of five-word shingles, all of the same weight however often they
   occur. ProbMinHash draws each shingle's arrivals from a Poisson process; a signature
   slot keeps the shingle that arrives there first, and drawing stops when no later arrival
   can win. Two signatures then agree in a slot with the Jaccard similarity of the sets, which
   is also what defines a link.
2. Texts with the same shingles form a class of copies at once, and only one of them goes on.
3. Slots are hashed in bands; texts that share a band meet in a bucket.
4. Shingles that no other candidate has bound a text's similarity to any other. Texts with
   too many are alone, and pairs whose bound is too low need no comparison.
5. In each bucket one leader is compared with all other members, by the exact Jaccard
   similarity of their shingle sets, and links merge texts into classes. Then the members outside
   a bucket's largest class are compared with its other classes. A large group of copies
   is thus settled by about one comparison per member instead of one per pair. No link is lost:
   each pair in a bucket is in one class, or has been compared, or is ruled out by one of three
   exact bounds: unshared shingles, distances to the leader that differ by more than a link
   allows (Jaccard distance obeys the triangle inequality), and parity bits. Each text has
   1024 of these, which say whether an odd number of its shingles fall on them. Every bit in
   which two texts differ stands for at least one shingle that only one of them has.
"""

from __future__ import annotations

import functools
import unicodedata

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.bloom import build_bloom, mix
from ledgerline.llm.common import free_name, small_batches, stored

WORDS = 5
BANDS, ROWS = 32, 6  # a pair of similarity 0.8 misses all bands six times in 100,000
GROUP_BYTES = 1 << 21
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 2**64)
LONG = 1 << 22  # characters of one text that are hashed at a time
# Scripts written without spaces: Thai to Lao, Myanmar, Khmer, kana, Han with its extensions.
SPACELESS = [(0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]
FILTER_BYTES = 16 << 20
PARITY_WORDS = 16


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of a 64-bit number, kept and lengthened when a longer text comes."""
    if len(_POWERS.get(base, ())) < n:
        factors = np.full(max(1 << 16, 2 * n), base, np.uint64)
        factors[0] = 1
        _POWERS[base] = np.multiply.accumulate(factors)
    return _POWERS[base][:n]


@functools.cache
def character_kinds() -> np.ndarray:
    """For each code point: 0 outside words, 1 inside them, 2 a word of its own."""
    kinds = np.array([c.isalnum() or unicodedata.category(c)[0] == "M" for c in map(chr, range(0x110000))], np.uint8)
    for low, high in SPACELESS:
        kinds[low : high + 1] *= 2
    return kinds


def spans(text: str):
    """The text in pieces of at most ``LONG`` characters, cut between words where it can be."""
    low = 0
    while len(text) - low > LONG:
        codes = np.frombuffer(text[low : low + LONG].encode("utf-32-le", "surrogatepass"), "<u4")
        gaps = np.flatnonzero(character_kinds()[codes] != 1)
        high = low + (int(gaps[-1]) + 1 if len(gaps) else LONG)
        yield text[low:high]
        low = high
    yield text[low:]


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, lower-cased. Punctuation of any script parts words; in scripts without
    spaces each character counts as a word. Long texts are hashed piece by piece."""
    found = []
    for piece in spans(text):
        codes = np.frombuffer(piece.lower().encode("utf-32-le", "surrogatepass"), "<u4")
        kinds = np.zeros(len(codes) + 2, np.uint8)
        kinds[1:-1] = character_kinds()[codes]
        own = kinds[1:-1]
        begins = np.flatnonzero((own == 2) | ((own == 1) & (kinds[:-2] != 1)))
        ends = np.flatnonzero((own == 2) | ((own == 1) & (kinds[2:] != 1))) + 1
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers(STEP, len(codes)), out=total[1:])
        found.append(mix((total[ends] - total[begins]) * powers(BACK, len(codes))[begins]))  # as if each word began at 0
    return np.concatenate(found)


def shingles(text: str) -> np.ndarray:
    """Hashes of the text's five-word sequences (see ``word_hashes``); of all its words if fewer."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = min(WORDS, len(words))
    out = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        out = out * np.uint64(STEP) + words[k : len(words) - n + 1 + k]
    return mix(out, n)


def prob_min_hash(elements: np.ndarray, owner: np.ndarray, n_owners: int, slots: int) -> np.ndarray:
    """ProbMinHash signatures of several sets at once, one row each.

    ``elements`` are distinct within their owner, and each owner has at least one.
    """
    first = np.full(n_owners * slots, np.inf)
    winner = np.zeros(n_owners * slots, np.uint64)
    clock = np.zeros(len(elements))
    draw = 0
    while len(elements):
        noise = mix(elements, draw)
        clock = clock - np.log((noise >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54)
        slot = owner * slots + (mix(noise, 1) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, slot, clock)
        won = clock == first[slot]
        winner[slot[won]] = elements[won]
        # An element whose clock has passed the latest winner of its set can win nothing more.
        going = clock < first.reshape(n_owners, slots).max(1)[owner]
        elements, owner, clock = elements[going], owner[going], clock[going]
        draw += 1
    return winner.reshape(n_owners, slots)


def grouped(batches):
    """Yields (doc, text) lists of bounded size from Arrow batches."""
    for batch in small_batches(batches):
        group, size = [], 0
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            group.append((doc, text))
            size += len(text)
            if size >= GROUP_BYTES:
                yield group
                group, size = [], 0
        if group:
            yield group


def signatures(batches):
    """(doc, digest of its shingle set, bands); texts without a word give no row."""
    for group in grouped(batches):
        docs, digests, elements = [], [], []
        for doc, text in group:
            own = np.unique(shingles(text))
            if len(own):
                docs.append(doc)
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                elements.append(own)
        if docs:
            owner = np.repeat(np.arange(len(docs)), [len(e) for e in elements])
            found = prob_min_hash(np.concatenate(elements), owner, len(docs), BANDS * ROWS).reshape(-1, BANDS, ROWS)
            bands = np.zeros((len(docs), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                bands = mix(bands ^ found[:, :, row], row)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(docs) + 1) * BANDS, pa.int32()), pa.array(bands.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(digests, pa.binary()), lists], ["doc", "digest", "bands"])


def shingle_sets(batches):
    """(doc, sorted distinct 32-bit shingle hashes)."""
    for group in grouped(batches):
        sets = [np.unique((shingles(t) >> np.uint64(32)).astype("<u4")).tobytes() for _, t in group]
        yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in group], pa.int64()), pa.array(sets, pa.binary())], ["doc", "shingles"])


def single_shingles(batches):
    """(shingle, doc) from rows of ``shingle_sets``."""
    for batch in batches:
        sets = [np.frombuffer(v.as_buffer(), "<i4") for v in batch.column(1)]
        if sets:
            docs = np.repeat(batch.column(0).to_numpy(), [len(x) for x in sets])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets)), pa.array(docs)], ["shingle", "doc"])


def parities(batches):
    """(doc, parity): the parity bits of each shingle set, as 64-bit integers."""
    bits = PARITY_WORDS * 64
    for batch in batches:
        rows = np.zeros((batch.num_rows, bits), np.uint8)
        for row, value in zip(rows, batch.column(1)):
            row[:] = np.bincount(np.frombuffer(value.as_buffer(), "<u4") % bits, minlength=bits) & 1
        words = pa.array(np.packbits(rows, axis=1).view(np.int64).ravel())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * PARITY_WORDS, pa.int32()), words)
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc", "parity"])


@F.arrow_udf(T.DoubleType())
def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaccard similarity of two shingle sets."""
    out = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a.as_buffer(), "<u4"), np.frombuffer(b.as_buffer(), "<u4")
        both = np.sort(np.concatenate([a, b]), kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        out.append(common / (len(a) + len(b) - common))
    return pa.array(out, pa.float64())


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links (a, b): the smallest node it is connected with.

    Labels spread to neighbours and are then looked up themselves, which halves long chains.
    """
    both = stored(spark, links.union(links.select("b", "a")).distinct().toDF("node", "other"), "links")
    labels = both.groupBy("node").agg(F.min("other").alias("near")).select("node", F.least("node", "near").alias("label"))
    while True:
        labels = stored(spark, labels.select("node", "label"), "labels")
        near = both.join(labels.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        near = labels.join(near, "node").withColumn("near", F.least("label", "near"))
        ahead = near.join(labels.toDF("near", "ahead"), "near")
        after = stored(spark, ahead.select("node", F.col("ahead").alias("label"), (F.col("ahead") < F.col("label")).alias("moved")), "labels")
        labels = after
        if after.where("moved").isEmpty():
            return after.select("node", "label")


def _cross_pairs(live: DataFrame, chosen: DataFrame, similarity: float) -> DataFrame:
    """(bucket, doc, a, b): each member with the chosen ones of other classes that it may link to."""
    chosen = chosen.select("bucket", *[F.col(c).alias(f"chosen_{c}") for c in chosen.columns if c != "bucket"])
    most = F.least("common", "chosen_common")  # bounds the number of shingles in both
    alike = most >= similarity * (F.col("size") + F.col("chosen_size") - most)
    near = F.coalesce(F.abs(F.col("far") - F.col("chosen_far")) <= 1 - similarity + 1e-9, F.lit(True))
    may_link = (F.col("label") != F.col("chosen_label")) & alike & near
    if "parity" in live.columns:
        differing = sum(F.bit_count(F.get("parity", F.lit(i)).bitwiseXOR(F.get("chosen_parity", F.lit(i)))) for i in range(PARITY_WORDS))
        allowed = (F.col("size") + F.col("chosen_size")) * ((1 - similarity) / (1 + similarity)) + 1e-6
        may_link &= F.coalesce(differing <= allowed, F.lit(True))
    pairs = live.join(chosen, "bucket").where(may_link)
    return pairs.select("bucket", "doc", F.least("doc", "chosen_doc").alias("a"), F.greatest("doc", "chosen_doc").alias("b"))


def _compare(spark: SparkSession, pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, similarity) of each distinct pair."""
    pairs = stored(spark, pairs.select("a", "b").distinct(), "distinct-pairs")
    both = pairs.join(sets.toDF("b", "right"), "b").join(sets.toDF("a", "left"), "a")
    return stored(spark, both.select("a", "b", jaccard("left", "right").alias("similarity")), "compared")


def _merge(spark: SparkSession, labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels (doc, label) after the links have joined classes."""
    if links.isEmpty():
        return labels
    named = links.join(labels.toDF("a", "label_a"), "a").join(labels.toDF("b", "label_b"), "b").select("label_a", "label_b").where("label_a <> label_b")
    merged = components(spark, named.toDF("a", "b")).toDF("label", "merged")
    return stored(spark, labels.join(merged, "label", "left").select("doc", F.coalesce("merged", "label").alias("label")), "labels")


def near_duplicates(spark: SparkSession, documents: DataFrame, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document id: (doc_id, class_id), the smallest id of its class.

    Classes are the connected groups of documents whose sets of five-word shingles have at
    least the given Jaccard similarity. Texts of fewer than five words are alike when all their
    words are. Null texts and texts without a word are alone in their class. Rows without an
    id are left out, and rows that share an id count as one document. Other columns are ignored.
    """
    source = documents.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).alias("text")).where("doc is not null")
    texts = source.where("text is not null")
    signed = stored(spark, texts.mapInArrow(signatures, "doc bigint, digest binary, bands array<bigint>"), "signatures")
    copies = stored(spark, signed.groupBy("digest").agg(F.min("doc").alias("first")), "copies")
    classes = signed.join(copies, "digest").groupBy("doc").agg(F.min("first").alias("first"))

    entries = signed.join(copies.select(F.col("first").alias("doc")).distinct(), "doc", "left_semi")
    entries = stored(spark, entries.select(F.explode("bands").alias("bucket"), "doc").distinct(), "bands")
    shared = stored(spark, entries.groupBy("bucket").count().where("count > 1").select("bucket"), "buckets")
    live = stored(spark, entries.join(shared, "bucket").withColumns({"label": F.col("doc"), "far": F.lit(None).cast("double")}), "members")
    candidates = stored(spark, live.select("doc").distinct(), "candidates")
    # The filter's size is fixed; what it lets through beyond the candidates does no harm.
    maybe = spark.sparkContext.broadcast(build_bloom(candidates, candidates.count(), 0.01, most_bytes=FILTER_BYTES))

    def wanted(batches):
        for batch in batches:
            yield batch.filter(pa.array(maybe.value.contains(batch.column(0).to_numpy().view(np.uint64))))

    sets = texts.mapInArrow(lambda batches: shingle_sets(wanted(batches)), "doc bigint, shingles binary")
    sets = stored(spark, sets, "shingle-sets")
    # What a text shares with any other candidate is at most its shingles that occur twice.
    alone = sets.mapInArrow(single_shingles, "shingle int, doc bigint").groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc").alias("doc")).where("n = 1")
    alone = alone.groupBy("doc").agg(F.count("*").alias("alone"))
    sizes = sets.groupBy("doc").agg(F.max(F.octet_length("shingles") / 4).alias("size")).join(alone, "doc", "left")
    sizes = sizes.select("doc", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("common"))
    live = stored(spark, live.join(sizes.where(F.col("common") >= similarity * F.col("size")), "doc"), "members")

    labels = candidates.withColumn("label", F.col("doc"))
    chosen = stored(spark, live.groupBy("bucket").agg(F.min_by("doc", F.xxhash64("doc", "bucket")).alias("doc")), "leaders")
    pairs = stored(spark, _cross_pairs(live, live.join(chosen, ["bucket", "doc"]), similarity), "pairs")
    compared = _compare(spark, pairs, sets)
    labels = _merge(spark, labels, compared.where(F.col("similarity") >= similarity))

    distances = pairs.join(compared, ["a", "b"]).select("bucket", "doc", (1 - F.col("similarity")).alias("far"))
    live = live.drop("label", "far").join(distances, ["bucket", "doc"], "left").join(chosen, ["bucket", "doc"], "left_anti")
    live = stored(spark, live.join(labels, "doc"), "members")
    largest = live.groupBy("bucket", "label").count().groupBy("bucket").agg(F.max_by("label", "count").alias("largest"), F.count("*").alias("classes"))
    largest = stored(spark, largest.where("classes > 1").select("bucket", "largest"), "largest")
    # Rows that share an id but not a text have no parity bits of their own and are compared in full.
    bits = sets.mapInArrow(parities, "doc bigint, parity array<bigint>").groupBy("doc").agg(F.min("parity").alias("parity"), F.max("parity").alias("other"))
    bits = stored(spark, bits.where("parity = other").select("doc", "parity"), "parities")
    live = stored(spark, live.join(largest, "bucket").join(bits, "doc", "left"), "members")
    others = stored(spark, live.where("label <> largest"), "others")
    compared = _compare(spark, _cross_pairs(live, others, similarity), sets)
    labels = _merge(spark, labels, compared.where(F.col("similarity") >= similarity))
    final = source.select("doc").distinct().join(classes, "doc", "left").withColumn("first", F.coalesce("first", "doc"))
    final = final.join(labels.toDF("first", "label"), "first", "left")
    return final.select(F.col("doc").alias("doc_id"), F.coalesce("label", "first").alias("class_id"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents with only the smallest id of each class left, and with all their columns.
    Rows without an id stay, and rows that share one stay or go together."""
    name = free_name(documents, "copy_id")
    copies = near_duplicates(spark, documents, id_column=id_column, **options).where("class_id <> doc_id").select(F.col("doc_id").alias(name))
    return documents.join(copies, F.col(id_column).cast("bigint") == F.col(name), "left_anti")
