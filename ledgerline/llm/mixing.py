"""Mixing sources to target weights: capped water-filling, then seeded repetition.

Every source is to supply a share of the mix in proportion to its weight, but none may be
repeated more often than ``max_epochs``. Sources that would be are clamped there, and what
they cannot supply is shared out among the others by weight, until no further source is
clamped. A source then needs each of its documents a whole number of times, plus a part of
them once more. That part is chosen by a seeded hash, so reruns pick the same documents.

The choice needs no sort of the documents. Sizes are added up per source and range of the
hash, then per hash within the one range where the target is met, and only the document at
the very end is cut short. A source that holds most of the corpus costs no more per task
than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import free_name, stored

WORD = r"[^\x20\x09-\x0D]+"
HASH_RANGES = 4096


def words(text: Column) -> Column:
    """The number of words of a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def first_words(text: Column, n: Column) -> Column:
    """The start of a text up to its n-th word, white space between words kept."""
    spaced = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    return F.array_join(F.slice(spaced, 1, n.cast("int")), "")


def fill_targets(spark: SparkSession, sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of (source, source_size, weight), one row per source.

    The targets add up to the sum of all sizes, unless ``max_epochs`` is below 1. Each round
    is one aggregate over the sources; a source is clamped at most once. Weights must be
    positive. A source without size has the target 0.
    """
    most = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, None
    while True:
        full = F.col("weight") * F.lit(level) >= most if clamped is not None else F.col("source_size") == 0
        found = sources.agg(
            F.sum("source_size").alias("total"),
            F.count_if(full).alias("clamped"),
            F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)).alias("supplied"),
            F.sum(F.when(~full, F.col("weight").cast("double"))).alias("open"),
        ).first()
        if found["open"] is None or found["clamped"] == clamped:
            break
        clamped, level = found["clamped"], (found["total"] - found["supplied"]) / found["open"]
    return sources.withColumn("target", F.when(full, most).otherwise(F.col("weight") * F.lit(level)).cast("double"))


def mix(
    spark: SparkSession,
    documents: DataFrame,
    weights: DataFrame,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    size_column: str = "size",
    source_column: str = "source",
) -> DataFrame:
    """The documents with ``source_size``, ``target`` (both of their source), ``repeats`` and ``taken``.

    ``weights`` has one row (source, weight) per source, null included; documents of a source
    without a weight take no part and are left out. ``repeats`` counts the whole copies that
    the mix takes, and ``taken`` the words of all copies. If ``taken`` is more than
    ``repeats * size``, the rest is one more copy cut short (see ``copies``). Sizes that are null
    count as 0. Rows that share an id and a size are taken alike, down to the same cut.
    All other columns stay, except that ones named like the new columns are replaced.
    An empty table gives an empty mix.
    """
    new = ["source_size", "target", "repeats", "taken"]
    rows = documents.drop(*[c for c in documents.columns if c.lower() in new])
    hashed, place = free_name(rows, "mix_hash"), free_name(rows, "mix_source")
    size = F.coalesce(F.col(size_column), F.lit(0)).cast("bigint")
    rows = rows.withColumn(hashed, F.xxhash64(F.lit(seed), F.col(id_column), size))
    narrow = rows.select(F.col(source_column).alias("source"), size.alias("size"), F.col(hashed).alias("hash"))
    narrow = narrow.withColumn("range", F.shiftrightunsigned("hash", 64 - (HASH_RANGES.bit_length() - 1)).cast("int"))

    ranges = stored(spark, narrow.groupBy("source", "range").agg(F.sum("size").alias("size")), "mix-ranges")
    sizes = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.join(weights.toDF("named", "weight"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    sources = fill_targets(spark, stored(spark, sizes, "mix-sources"), max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("repeats", whole.cast("int"))
    sources = sources.withColumn("rest", F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("bigint"))

    # The first range, and in it the first hash, at which the running size reaches the rest.
    reached = _reached(ranges.withColumn("before", F.lit(0).cast("bigint")), sources, "range")
    inside = narrow.join(reached.toDF("named", "last_range", "before"), F.col("source").eqNullSafe(F.col("named")) & (F.col("range") == F.col("last_range")))
    by_hash = inside.groupBy("source", "hash", "before").agg(F.sum("size").alias("size"))
    last = _reached(by_hash, sources, "hash", with_size=True)
    last = last.toDF("named", "last_hash", "before", "last_size")
    plan = sources.join(last, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    share = F.coalesce((F.col("rest") - F.col("before")) / F.col("last_size"), F.lit(0.0))
    plan = plan.select(
        F.col("source").alias(place), "source_size", "target", "repeats",
        F.col("last_hash").alias(f"{hashed}_last"), share.alias(f"{hashed}_share"),
    )
    plan = stored(spark, plan, "mix-plan")

    mixed = rows.join(plan, F.col(source_column).eqNullSafe(F.col(place)))
    last, range_of = F.col(f"{hashed}_last"), lambda c: F.shiftrightunsigned(c, 64 - (HASH_RANGES.bit_length() - 1))
    order = lambda c: F.struct(range_of(c), c)  # the order in which the ranges were added up
    part = (
        F.when(F.col(hashed) == last, F.round(size * F.col(f"{hashed}_share")))
        .when(order(F.col(hashed)) < order(last), size)
        .otherwise(0)
    )
    more = part.cast("bigint") == size
    mixed = mixed.withColumn("taken", (size * F.col("repeats") + part).cast("bigint"))
    mixed = mixed.withColumn("repeats", F.col("repeats") + F.when((size > 0) & more, 1).otherwise(0))
    return mixed.drop(hashed, place, f"{hashed}_last", f"{hashed}_share")


def _reached(sums: DataFrame, sources: DataFrame, key: str, with_size: bool = False) -> DataFrame:
    """Per source the first ``key`` at which the running size reaches the source's ``rest``,
    with the size before it. Sources whose rest is 0 have no row."""
    running = Window.partitionBy("source").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = sums.withColumn("upto", F.col("before") + F.sum("size").over(running))
    rests = sources.where("rest > 0").select(F.col("source").alias("named"), "rest")
    met = sums.join(rests, F.col("source").eqNullSafe(F.col("named"))).where("upto >= rest and upto - size < rest")
    return met.select("source", key, (F.col("upto") - F.col("size")).alias("before"), *(["size"] if with_size else []))


def copies(mixed: DataFrame, text_column: str = "text", size_column: str = "size") -> DataFrame:
    """One row per copy that the mix takes, with ``copy`` counted from 1; a last copy that is cut
    short holds the first words only. Documents without words are not repeated and drop out."""
    rest = F.col("taken") - F.col("repeats") * F.coalesce(F.col(size_column), F.lit(0))
    n = F.col("repeats") + (rest > 0).cast("int")
    rows = mixed.where(F.col("taken") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), n)))
    return rows.withColumn(text_column, F.when(F.col("copy") <= F.col("repeats"), F.col(text_column)).otherwise(first_words(F.col(text_column), rest)))
