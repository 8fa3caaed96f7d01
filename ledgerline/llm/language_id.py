"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of letter sequences. A document gets the language whose model gives
its letters the lowest cross-entropy, divided by their number so that long and short texts
compare. It is rejected when even that model finds it too strange. The limit lies between labelled
documents held back for calibration and documents of other languages, judged as if their own had no model.

Only letters and the gaps between words are modelled, lower-cased. The tables of all
languages are merged into arrays sorted by n-gram hash, so one search answers for every
language.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import piecewise, small_batches

GAPS = re.compile(r"[\W\d_]+")
FEW_TEXTS = 50  # a language with fewer sampled texts calibrates on the second half of each
LEAST_TEXTS = 30  # so many texts of a language are sampled, however long they are
FACTOR = np.uint64(0x9E3779B97F4A7C15)
DISCOUNT = 0.75
SLICE = 1 << 19
SCORED = 1 << 17  # so many characters are scored at once, which bounds a worker's memory
UNKNOWN = "und"
PREDICTION = "struct<lang: string, score: double, accepted: boolean, cross_entropy: double, n_letters: bigint>"


@functools.cache
def other_numbers() -> re.Pattern:
    """Numbers that Python takes for word characters but that are no letters, such as fractions and
    circled digits."""
    found = [c for c in map(chr, range(0x110000)) if c.isnumeric() and not c.isalpha() and not c.isdecimal()]
    basic, rest = "".join(c for c in found if c < "\U00010000"), "".join(c for c in found if c >= "\U00010000")
    return re.compile(f"[{basic}]+|(?=[\U00010000-\U0010ffff])[{rest}]+")  # the first set is looked up in one step


def letters(text: str | None) -> str:
    """The words of a text, lower-cased, with one space between them."""
    words = GAPS.sub(" ", (text or "").lower())
    if not words.isascii() and other_numbers().search(words):
        words = GAPS.sub(" ", other_numbers().sub(" ", words))
    return words.strip()


def positions(texts: list[str], order: int, size: int = SLICE):
    """Yields, slice by slice, the document of each scored character and its hashes.

    hashes[k] identifies the character with the k before it. Every text is preceded by
    order - 1 spaces and followed by one, which is scored as its end.
    """
    pad = " " * (order - 1)
    codes = np.frombuffer("".join(f"{pad}{t} " for t in texts).encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(lengths + order - 1) - lengths - order + 1
    for low in range(0, len(codes) - order + 1, size):
        own = codes[low : low + size + order - 1].astype(np.uint64) + np.uint64(1)
        n = len(own) - order + 1
        where = low + np.arange(n)
        doc = np.searchsorted(starts, where, "right") - 1
        scored = where - starts[doc] < lengths[doc]
        hashes, value, factor = [], np.zeros(n, np.uint64), np.uint64(1)
        for k in range(order):
            value = value + own[order - 1 - k : order - 1 - k + n] * factor
            factor = np.uint64(int(factor) * int(FACTOR) % 2**64)
            hashes.append(value[scored])
        yield low, where[scored], doc[scored], hashes, codes


def hash_grams(grams: np.ndarray) -> np.ndarray:
    """The hash of each row of character codes, as ``positions`` computes it."""
    value, factor = np.zeros(len(grams), np.uint64), np.uint64(1)
    for column in grams.T[::-1]:
        value = value + (column.astype(np.uint64) + np.uint64(1)) * factor
        factor = np.uint64(int(factor) * int(FACTOR) % 2**64)
    return value


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class Level:
    """All languages' n-grams of one length."""

    grams: np.ndarray  # sorted hashes
    logp: np.ndarray  # grams x languages, shorter contexts already mixed in
    contexts: np.ndarray  # sorted hashes of n-grams less their last character
    backoff: np.ndarray  # contexts x languages, log weight of the next shorter level


@dataclass
class Models:
    """The models of all languages, with the limits that calibration found."""

    languages: list[str]
    order: int
    levels: list[Level]
    unseen: np.ndarray  # log probability of a character that no text had, by language
    normal: dict[str, tuple[float, float, float]] = field(default_factory=dict)  # centre, spread, limit of the distance

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Cross-entropy per character of each text under each language, in nats."""
        sums = np.zeros((len(texts), len(self.languages)))
        for _, _, doc, hashes, _ in positions(texts, self.order, SCORED):
            values = self._log_probabilities(hashes)
            for j in range(len(self.languages)):
                sums[:, j] -= np.bincount(doc, values[:, j], len(texts))
        return sums / np.array([[len(t) + 1] for t in texts])

    def _log_probabilities(self, hashes: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(hashes[0]), len(self.languages)), np.float32)
        left = np.arange(len(out))
        for k in range(self.order - 1, -1, -1):
            level, own = self.levels[k], hashes[k][left]
            at, hit = find(level.grams, own)
            out[left[hit]] += level.logp[at[hit]]
            left = left[~hit]
            if len(left) and k:
                at, known = find(level.contexts, hashes[k][left] - hashes[0][left])
                out[left[known]] += level.backoff[at[known]]
        out[left] += self.unseen
        return out

    def distance(self, language: str, entropy: float, n: int) -> float:
        """How far a text lies above its language's usual cross-entropy, in units of its spread."""
        centre, spread, _ = self.normal.get(language, (0.0, 1.0, 0.0))
        return (entropy - centre) / (spread * (0.2 + n**-0.5))

    def predict(self, texts: list[str | None]) -> list[dict]:
        """The language of each text with a score from 0 to 1 and whether it is accepted.

        Without any model, texts with a letter are accepted, since nothing speaks against them.
        """
        cleaned = [letters(t) for t in texts]
        out = [{"lang": UNKNOWN, "score": 0.0, "accepted": bool(t) and not self.languages, "cross_entropy": None, "n_letters": len(t) - t.count(" ")} for t in cleaned]
        group, size = [], 0
        for i, text in enumerate(cleaned):
            if text and self.languages:
                group.append(i)
                size += len(text)
            if group and (size > 4 * SCORED or i == len(cleaned) - 1):
                for i, row in zip(group, self.entropies([cleaned[i] for i in group])):
                    best, n = int(row.argmin()), len(cleaned[i])
                    language = self.languages[best]
                    share = float(1 / np.exp((row[best] - row) * min(n, 50)).sum())
                    usual = language not in self.normal or self.distance(language, row[best], n) <= self.normal[language][2]
                    out[i] = {"lang": language, "score": share if usual else 0.0, "accepted": bool(usual), "cross_entropy": float(row[best]), "n_letters": n - cleaned[i].count(" ")}
                group, size = [], 0
        return out


def build(counts: dict[str, tuple[np.ndarray, np.ndarray]], order: int) -> Models:
    """Models from each language's n-grams of the full length (rows of character codes) and counts."""
    languages = sorted(counts)
    if not languages:
        return Models([], order, [], np.zeros(0, np.float32))
    own: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]] = {}
    for language, (grams, n) in counts.items():
        own[language, order - 1] = grams, n
        for k in range(order - 2, -1, -1):
            # Shorter n-grams count the different characters before them, not their occurrences.
            own[language, k] = np.unique(own[language, k + 1][0][:, 1:], axis=0, return_counts=True)
    alphabet = len(np.unique(np.concatenate([own[x, 0][0] for x in languages]))) + 1
    levels: list[Level] = []
    unseen = np.zeros(len(languages), np.float32)
    for k in range(order):
        grams = np.unique(np.concatenate([own[x, k][0] for x in languages]), axis=0)
        keys, contexts = hash_grams(grams), hash_grams(grams)
        contexts = keys - (grams[:, -1].astype(np.uint64) + np.uint64(1))
        distinct = np.unique(contexts)
        context_at = np.searchsorted(distinct, contexts)
        if k:
            below = levels[-1].logp[find(levels[-1].grams, hash_grams(grams[:, 1:]))[0]]
        else:
            below = np.full((len(grams), len(languages)), -np.log(alphabet), np.float32)
        sorter = np.argsort(keys)
        found = np.zeros((len(grams), len(languages)))
        weight = np.ones((len(distinct), len(languages)))
        for j, language in enumerate(languages):
            rows, n = own[language, k]
            at = sorter[np.searchsorted(keys, hash_grams(rows), sorter=sorter)]
            total = np.bincount(context_at[at], n, len(distinct))
            kinds = np.bincount(context_at[at], minlength=len(distinct))
            seen = total > 0
            weight[seen, j] = DISCOUNT * kinds[seen] / total[seen]
            found[at, j] = (n - DISCOUNT) / total[context_at[at]]
        logp = np.log(found + weight[context_at] * np.exp(below))
        if not k:
            unseen = np.log(weight[0] / alphabet).astype(np.float32)
        levels.append(Level(keys[sorter], logp[sorter].astype(np.float32), distinct, np.log(weight).astype(np.float32)))
    return Models(languages, order, levels, unseen)


def count_grams(order: int):
    """Turns batches of (lang, text) into (lang, n-gram, count), summed within each batch."""

    def count(batches):
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own := letters(text):
                    by_language.setdefault(language, []).append(own)
            for language, texts in by_language.items():
                for _, where, _, hashes, codes in positions(texts, order):
                    _, first, n = np.unique(hashes[-1], return_index=True, return_counts=True)
                    grams = codes[where[first][:, None] + np.arange(order)]
                    strings = [row.tobytes().decode("utf-32-le", "surrogatepass") for row in grams]
                    yield pa.RecordBatch.from_arrays([pa.array([language] * len(n)), pa.array(strings), pa.array(n)], ["lang", "gram", "n"])

    return count


def train(spark: SparkSession, labelled: DataFrame, lang_column: str = "lang", text_column: str = "text", order: int = 5, sample_chars: int = 2_000_000) -> Models:
    """Fit the models on labelled documents; rows without a label or text are ignored.

    ``sample_chars`` bounds the fit: of each language, whole documents of about that many
    characters in total are drawn by a hash of their text, but about ``LEAST_TEXTS`` at least, and all of
    them if it has fewer. The size of the models follows from the bound, not from the corpus, so they
    can be broadcast. A fifth of the sample calibrates the rejection. A language with few texts
    spares none: it is first learned from the first half of each and judged on the second, and
    then learned anew from whole texts.
    """
    source = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text is not null")
    sizes = source.groupBy("lang").agg(F.sum(F.char_length("text")).alias("chars"), F.count("*").alias("n")).collect()
    if not sizes:
        return build({}, order)
    shares = {r["lang"]: min(1.0, max(sample_chars / max(1, r["chars"]), LEAST_TEXTS / r["n"])) for r in sizes}
    few = [r["lang"] for r in sizes if shares[r["lang"]] * r["n"] < FEW_TEXTS]
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    drawn = source.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    scarce, half = F.col("lang").isin(few), F.ceil(F.char_length("text") / 2).cast("int")
    held_back = F.pmod(F.xxhash64("text", F.lit("calibration")), F.lit(5)) == 0
    taught = F.when(scarce, F.substr("text", F.lit(1), half)).when(~held_back, F.col("text"))
    judged = F.when(scarce, F.substr("text", half + 1)).when(held_back, F.col("text"))

    def counted(texts: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        grams = texts.mapInArrow(count_grams(order), "lang string, gram string, n bigint")
        table = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
        counts, names = {}, np.array(table["lang"].to_pylist(), object)
        for language in sorted(set(names)):
            mine = table.filter(pa.array(names == language))
            codes = np.frombuffer("".join(mine["gram"].to_pylist()).encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, order)
            counts[language] = codes, mine["n"].to_numpy()
        return counts

    counts = counted(drawn.select("lang", taught.alias("text")).where("text is not null"))
    models = build(counts, order)
    if not models.languages:
        return models
    shared = spark.sparkContext.broadcast(models)

    def measure(batches):
        for batch in small_batches(batches):
            rows = [(k, own) for k, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if (own := letters(t))]
            if rows:
                found = shared.value.entropies([t for _, t in rows])
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows]), pa.array(found.tolist()), pa.array([len(t) for _, t in rows])], ["lang", "entropies", "n"])

    tests = drawn.select("lang", judged.alias("text")).where("text is not null")
    calibrate(models, [tuple(r) for r in tests.mapInArrow(measure, "lang string, entropies array<double>, n bigint").collect()])
    if few:
        limits, models = models.normal, build(counts | counted(drawn.where(scarce)), order)
        models.normal = limits
    return models


def calibrate(models: Models, rows: list[tuple[str, list[float], int]]) -> None:
    """Set each language's limit from held-back texts: (lang, cross-entropy under each model, length).

    Texts that another language's model fits better than their own are taken for mislabelled and left out.
    """
    every = [(k, np.array(e), n) for k, e, n in rows if k in models.languages]
    rows = [r for r in every if models.languages[int(np.argmin(r[1]))] == r[0]]
    centres, spreads = {}, {}
    for j, language in enumerate(models.languages):
        own = np.array([(e[j], n) for k, e, n in rows if k == language] or [(e[j], n) for k, e, n in every if k == language])
        if len(own):
            centres[language] = float(np.median(own[:, 0]))
            if len(own) >= 10:
                spreads[language] = float(np.sqrt(np.mean(((own[:, 0] - centres[language]) / (0.2 + own[:, 1] ** -0.5)) ** 2))) + 1e-3
    # A language with few texts takes the spread of the others, and the centre if it has none.
    usual = float(np.median(list(spreads.values()))) if spreads else 0.2
    for language in models.languages:
        centre = centres.get(language, max(centres.values(), default=0.0))
        models.normal[language] = centre, spreads.get(language, usual), 0.0
    strangers: dict[str, list[float]] = {}
    for k, e, n in rows:
        others = np.where(np.array(models.languages) == k, np.inf, e)
        taken_for = models.languages[int(others.argmin())]
        if taken_for != k:
            strangers.setdefault(taken_for, []).append(models.distance(taken_for, float(others.min()), n))
    for language, (centre, spread, _) in models.normal.items():
        j = models.languages.index(language)
        own = [models.distance(language, e[j], n) for k, e, n in rows if k == language]
        largest = max(own) if len(own) >= 10 else max([*own, 3.0])  # few texts may lie too close by chance
        limit = 3 * max(largest, 6.0)  # where no other language comes near
        if language in strangers:
            nearest = float(np.quantile(strangers[language], 0.02))
            limit = min(limit, max(largest, largest + 0.6 * (nearest - largest)))  # new texts of the language need the room
        models.normal[language] = centre, spread, float(limit)


def predictor(spark: SparkSession, models: Models):
    """A column function from text to lang, score, accepted, cross_entropy and n_letters.

    A text that is null or has no letter gets ``und``, score 0 and is not accepted.
    """
    shared = spark.sparkContext.broadcast(models)

    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_()), ("cross_entropy", pa.float64()), ("n_letters", pa.int64())])

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        return piecewise(lambda some: pa.array(shared.value.predict(some.to_pylist()), kind), texts)

    return predict
