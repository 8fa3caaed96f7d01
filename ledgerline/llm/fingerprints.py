"""Document fingerprints that add up: a homomorphic hash of a document's paragraphs.

Each paragraph (line) is hashed to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors, each coordinate modulo 2^32. Paragraph order does not matter, and a
paragraph is inserted or deleted by adding or subtracting its vector, without reading the
rest. A vector has two parts:

* 8 coordinates are hashes of the whole paragraph. Together their 256 bits tell documents apart.
* 64 coordinates count in how many of the paragraph's word pairs a given hash bit is set.
  Less their mean, they are random projections of the document's word pairs, so the
  cosine of two documents' coordinates estimates the cosine of their word pairs.

Everything is a Spark expression or aggregate. Word pairs are summed where they are read, so
one row per document leaves each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRONG, WIDE = 8, 64
MODULUS = 1 << 32
HALVES = 0x0000000100000001  # the lowest bit of either half


def paragraph_hashes(text: Column) -> Column:
    """The first 8 coordinates: sums over the paragraphs modulo 2^32."""
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n")

    def coordinate(seed: int, shift: int) -> Column:
        half = F.transform(paragraphs, lambda p: F.shiftrightunsigned(F.xxhash64(p, F.lit(seed)), shift).bitwiseAND(F.lit(MODULUS - 1)))
        return F.aggregate(half, F.lit(0).cast("bigint"), lambda total, h: (total + h) % MODULUS)

    return F.array(*[coordinate(seed, shift) for seed in range(STRONG // 2) for shift in (0, 32)])


def fingerprints(documents: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """One row per key: the key columns and ``vector``, 72 coordinates as array<bigint>.

    A null text counts as empty. Rows that share a key are the paragraphs of one document and are
    added up. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    source = documents.select(*keys, text.alias("own_text"))
    strong = source.select(*keys, paragraph_hashes(F.col("own_text")).alias("own_strong"))
    strong = strong.groupBy(*keys).agg(*[F.sum(F.get("own_strong", F.lit(i))).alias(f"own_s{i}") for i in range(STRONG)])

    paragraph = source.select(*keys, F.explode(F.split("own_text", "\n")).alias("own_paragraph")).where("own_paragraph <> ''")
    words = F.split("own_paragraph", " ")
    pairs = paragraph.select(*keys, words.alias("own_words"))
    pairs = pairs.select(*keys, F.explode(F.arrays_zip(F.col("own_words").alias("a"), F.slice("own_words", 2, F.size("own_words")).alias("b"))).alias("pair"))
    pairs = pairs.select(*keys, F.xxhash64("pair.a", "pair.b").alias("own_hash"))
    # Each sum holds two counts of at most 2^31, in its upper and its lower half.
    counts = pairs.groupBy(*keys).agg(F.count("*").alias("own_n"), *[F.sum(F.shiftrightunsigned("own_hash", i).bitwiseAND(F.lit(HALVES))).alias(f"own_w{i}") for i in range(WIDE // 2)])

    both = strong.alias("s").join(counts.alias("c"), [F.col(f"s.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys], "left")
    zero = F.lit(0).cast("bigint")
    wide = [2 * half - F.coalesce(F.col("own_n"), zero) for i in range(WIDE // 2) for half in _halves(F.coalesce(F.col(f"own_w{i}"), zero))]
    vector = F.array(*[F.pmod(c, F.lit(MODULUS)) for c in [F.col(f"own_s{i}") for i in range(STRONG)] + wide])
    return both.select(*[F.col(f"s.{k}").alias(k) for k in keys], vector.alias("vector"))


def _halves(packed: Column) -> list[Column]:
    return [packed.bitwiseAND(F.lit(MODULUS - 1)), F.shiftrightunsigned(packed, 32)]


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """The fingerprint of both documents' paragraphs, or with sign -1 of the left one's without the right one's."""
    return F.zip_with(left, right, lambda a, b: F.pmod(a + sign * b, F.lit(MODULUS)))


def as_text(vector: Column) -> Column:
    """The fingerprint in hexadecimal, 8 digits per coordinate."""
    return F.array_join(F.transform(vector, lambda c: F.lpad(F.lower(F.hex(c)), 8, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """From 0 to 1, how many word pairs two documents share: 1 for equal vectors."""

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(_signed(a), _signed(b), lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    size = F.sqrt(dot(left, left) * dot(right, right))
    cosine = F.when(size > 0, dot(left, right) / size).otherwise(0.0)
    return F.when(left == right, 1.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), cosine)))


def _signed(vector: Column) -> Column:
    """The coordinates that count word pairs, as numbers around zero."""
    wide = F.slice(vector, STRONG + 1, WIDE)
    return F.transform(wide, lambda c: F.when(c >= MODULUS // 2, c - MODULUS).otherwise(c).cast("double"))
