"""Benchmark decontamination: BM25 search of every training passage over the test items.

Test items form an inverted index whose postings lie in blocks, each with its largest impact. All
documents are cut into overlapping passages, and each passage is a query. Passages whose
terms cannot reach the threshold even with their largest impacts are skipped, then the same
test is made per block, and only surviving blocks are scored (block-max pruning). Impacts are
divided by the item's score against itself, so one threshold fits short and long items.
Every item above it is then verified: its question and its answer must both stand in the document.

Numpy runs these steps for many passages at once inside each task. Documents are read in one
scan and not shuffled. Items are broadcast in sets of bounded size, with one scan per set.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import free_name, small_batches, stored

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
PASSAGE, STRIDE, BLOCK = 128, 64, 32
K1, B = 1.2, 0.75
GROUP_WORDS = 200_000
RUN = 5  # so many words in a row count as taken from an item
NEAR = 20  # so many words, such as a label or a list of choices, may part a short answer from its question
MATCH = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def expand(pointers: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All entries of the given rows of a pointer array: (index into rows, entry)."""
    sizes = pointers[rows + 1] - pointers[rows]
    source = np.repeat(np.arange(len(rows)), sizes)
    return source, np.arange(len(source)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + pointers[rows][source]


@dataclass
class Index:
    """Postings of item segments (at most STRIDE words each), in blocks of BLOCK segments."""

    terms: dict[str, int]
    largest: np.ndarray  # by term
    term_blocks: np.ndarray  # pointers: term -> its blocks
    block: np.ndarray
    block_max: np.ndarray
    block_postings: np.ndarray  # pointers: (term, block) -> its postings
    segment: np.ndarray
    impact: np.ndarray
    item_of: np.ndarray  # segment -> position in items
    items: list[tuple[int, list[str], int]]  # id, words, words of the question

    def search(self, passages: np.ndarray, terms: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All (passage, segment, score) at or above the threshold, from distinct (passage, term) pairs."""
        if not len(terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        alive = np.bincount(passages, self.largest[terms])[passages] >= threshold
        passages, terms = passages[alive], terms[alive]
        source, at = expand(self.term_blocks, terms)
        where = passages[source] * (self.block.max() + 1) + self.block[at]
        _, place = np.unique(where, return_inverse=True)
        alive = np.bincount(place, self.block_max[at])[place] >= threshold if len(place) else np.zeros(0, bool)
        passages, at = passages[source[alive]], at[alive]
        source, posting = expand(self.block_postings, at)
        pairs, place = np.unique(passages[source] * len(self.item_of) + self.segment[posting], return_inverse=True)
        scores = np.bincount(place, self.impact[posting], len(pairs))
        hit = scores >= threshold
        return pairs[hit] // len(self.item_of), pairs[hit] % len(self.item_of), scores[hit]


def segments_of(words: list[str]) -> list[list[str]]:
    """An item's words in segments; a short tail adds nothing that its item lacks and is left out."""
    return [words[low : low + STRIDE] for low in range(0, len(words), STRIDE) if low == 0 or len(words) - low >= 8]


@dataclass
class Statistics:
    """How common words are among the segments of all items, however many sets these form."""

    segments: int
    mean: float  # words a segment
    frequency: dict[str, int]  # segments that hold a word


def build_index(items: list[tuple[int, str]], whole: Statistics | None = None) -> Index | None:
    """The index of (id, text) items; those without a word are left out. ``whole`` has the
    statistics of all items where these are only some."""
    own, segments, item_of = [], [], []
    for item, text in items:
        if words := words_of(text):
            answer = words_of(SENTENCE_END.split(text.strip())[-1])
            question = len(words) - len(answer) if 0 < len(answer) < len(words) else len(words)
            for segment in segments_of(words):
                segments.append(segment)
                item_of.append(len(own))
            own.append((item, words, question))
    if not own:
        return None
    order = sorted(range(len(segments)), key=lambda i: len(segments[i]))  # like impacts share blocks
    segments, item_of = [segments[i] for i in order], np.array(item_of)[order]
    if whole is None:
        whole = Statistics(len(segments), sum(map(len, segments)) / len(segments), Counter(w for s in segments for w in set(s)))
    frequency, mean, total_segments = whole.frequency, whole.mean, whole.segments
    terms = {w: i for i, w in enumerate(sorted({w for s in segments for w in s}))}
    rows = []
    for i, segment in enumerate(segments):
        counts = Counter(segment)
        impacts = {
            w: np.log1p((total_segments - frequency[w] + 0.5) / (frequency[w] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * len(segment) / mean))
            for w, n in counts.items()
        }
        total = sum(impacts.values())
        rows += [(terms[w], i // BLOCK, i, x / total) for w, x in impacts.items()]
    rows.sort()
    term, block, segment, impact = (np.array(c) for c in zip(*rows))
    starts = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (block[1:] != block[:-1])])
    block_max = np.maximum.reduceat(impact, starts)
    term_blocks = np.searchsorted(term[starts], np.arange(len(terms) + 1))
    largest = np.maximum.reduceat(block_max, term_blocks[:-1])
    return Index(terms, largest, term_blocks, block[starts], block_max, np.r_[starts, len(term)], segment, impact, item_of, own)


def stands_beside(part: list[str], other: list[str], follows: bool, words: list[str], document: str) -> bool:
    """Whether the document has the whole part on its side of a place where the other part was found.

    At most NEAR words may lie between them, and words found as the other part do not count.
    """
    if f" {' '.join(part)} " not in document:
        return False
    n = min(RUN, len(other))
    starts = np.cumsum([1] + [len(w) + 1 for w in words])
    near, taken = np.zeros(len(words), bool), np.zeros(len(words), bool)
    for i in range(len(other) - n + 1):
        run = f" {' '.join(other[i : i + n])} "
        at = document.find(run)
        while at >= 0:
            place = int(np.searchsorted(starts, at + 1))
            low = place - i - (0 if follows else NEAR + len(part))
            near[max(0, low) : max(0, place - i + len(other) + (NEAR + 1 if follows else 0))] = True
            taken[place : place + n] = True
            at = document.find(run, at + 1)
    return any(words[k : k + len(part)] == part and not taken[k : k + len(part)].any() for k in np.flatnonzero(near & ~taken))


def overlap(item: tuple[int, list[str], int], words: list[str], document: str) -> tuple[float, float]:
    """The shares of the question's and the answer's words that the document has too.

    Words count in runs of five, or as the whole item if that is shorter. A question or an answer of
    fewer than five words also counts when it stands whole beside the other part, whatever lies
    between. ``document`` is its words with a space around each.
    """
    _, own, question = item
    n = min(RUN, len(own))
    held = np.zeros(len(own), bool)
    for i in range(len(own) - n + 1):
        if f" {' '.join(own[i : i + n])} " in document:
            held[i : i + n] = True
    if question == len(own):
        return float(held.mean()), float(held.mean())
    if len(own) >= RUN:
        for part, other, follows in ((slice(question), slice(question, None), False), (slice(question, None), slice(question), True)):
            if len(own[part]) < RUN and not held[part].all() and stands_beside(own[part], own[other], follows, words, document):
                held[part] = True
    return float(held[:question].mean()), float(held[question:].mean())


def find_matches(index: Index, documents: list[tuple[int, list[str]]], threshold: float, least_overlap: float) -> list[tuple]:
    """The verified items of each document, as rows of MATCH."""
    terms = np.fromiter((index.terms.get(w, -1) for _, words in documents for w in words), np.int64)
    lengths = np.array([len(words) for _, words in documents])
    doc = np.repeat(np.arange(len(documents)), lengths)
    inside = np.arange(len(terms)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    first = np.cumsum(lengths // STRIDE + 2) - (lengths // STRIDE + 2)  # passages before each document
    known = terms >= 0
    # The word at position p lies in the passage that begins at its stride and in the one before.
    passage = first[doc[known]] + inside[known] // STRIDE + 1
    passage = np.r_[passage, passage - 1]
    pairs = np.unique(passage * len(index.terms) + np.r_[terms[known], terms[known]])
    passages, segments, scores = index.search(pairs // len(index.terms), pairs % len(index.terms), threshold)
    best: dict[tuple[int, int], float] = {}
    for d, i, score in zip(np.searchsorted(first, passages, "right") - 1, index.item_of[segments], scores):
        best[d, i] = max(best.get((d, i), 0.0), float(score))
    rows, joined, at = [], "", -1
    for (d, i), score in sorted(best.items()):
        if d != at:
            joined, at = f" {' '.join(documents[d][1])} ", d
        question, answer = overlap(index.items[i], documents[d][1], joined)
        if min(question, answer) >= least_overlap:
            rows.append((documents[d][0], index.items[i][0], min(1.0, score), question, answer))
    return rows


def count_words(batches):
    """(item_set, word, n): in how many segments of each batch's items a word stands. The null word
    counts the segments, and the empty one their words."""
    for batch in batches:
        counts: Counter = Counter()
        for item_set, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for segment in segments_of(words_of(text)) if words_of(text) else []:
                counts.update({(item_set, w): 1 for w in {*segment, None}})
                counts[item_set, ""] += len(segment)
        rows = [(*key, n) for key, n in counts.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.int64()))], ["item_set", "word", "n"])


def contaminated(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, threshold: float = 0.5, least_overlap: float = 0.6, items_per_scan: int = 50_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and test item it contains: (doc_id, item_id, score, question_overlap, answer_overlap).

    ``benchmark`` has item_id and text; the last sentence of a text is taken as the answer and the
    rest as the question, and a single sentence as both. An answer of a few words is looked for on its
    own, near its question. Items beyond ``items_per_scan`` go into further
    sets, each searched in a scan of its own, so what is broadcast stays bounded and no item is
    left out. Items and documents without a word match nothing. Rows that share a document id are
    searched one by one. Other columns are ignored.
    """
    source = documents.select(F.col(id_column).cast("bigint"), F.col(text_column))
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text")).where("text is not null").distinct()
    sets = max(1, -(-items.count() // items_per_scan))

    def search(shared):
        def run(batches):
            index = shared.value
            for batch in small_batches(batches):
                group, size, rows = [], 0, []
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    if words := words_of(text):
                        group.append((doc, words))
                        size += len(words)
                    if size >= GROUP_WORDS:
                        rows += find_matches(index, group, threshold, least_overlap)
                        group, size = [], 0
                if group:
                    rows += find_matches(index, group, threshold, least_overlap)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        return run

    names, types = [c.split()[0] for c in MATCH.split(", ")], [pa.int64()] * 2 + [pa.float64()] * 3
    found = spark.createDataFrame([], MATCH)
    items = items.withColumn("item_set", F.pmod(F.xxhash64("item_id", "text"), F.lit(sets)))
    if sets > 1:
        words = stored(spark, items.select("item_set", "text").mapInArrow(count_words, "item_set bigint, word string, n bigint"), "item-words")
        totals = stored(spark, words.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
        segments, length = (totals.where(c).first()["n"] for c in ("word is null", "word = ''"))
    for i in range(sets):
        own, whole = items.where(F.col("item_set") == i).select("item_id", "text").collect(), None
        if sets > 1:
            known = totals.join(words.where(F.col("item_set") == i).select("word").distinct(), "word", "left_semi")
            whole = Statistics(segments, length / segments, dict(map(tuple, known.collect())))  # words of this set alone
        if index := build_index([tuple(r) for r in own], whole):
            one = source.mapInArrow(search(spark.sparkContext.broadcast(index)), MATCH)
            found = one if sets == 1 else found.union(one)
    return found


def remove_contaminated(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents that contain no test item, with all their columns. Those without an id stay."""
    name = free_name(documents, "found_id")
    found = contaminated(spark, documents, benchmark, id_column=id_column, **options).select(F.col("doc_id").alias(name)).distinct()
    return documents.join(found, F.col(id_column).cast("bigint") == F.col(name), "left_anti")
