"""Packing documents into fixed-length training sequences, by harmonic classes.

A piece of length n belongs to class k when k pieces of its length fit a sequence but k + 1
do not. Bins of class k hold exactly k pieces, so any worker can place a piece knowing only
its rank within its class. Large pieces waste most under this rule, so a document's
remainder is first cut at powers of two, which fill their bins exactly, until what is left
is at most an eighth of a sequence and wastes little.
"""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import pieces
from ledgerline.llm.common import small_batches, stored

PIECE = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "class int, worker int, rank bigint, token_ids binary"
)


def cut(tokens: int, capacity: int) -> list[int]:
    """Piece lengths of one document: full sequences, powers of two, then a short rest."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest > max(1, capacity // 8):
        lengths.append(1 << (rest.bit_length() - 1))
        rest -= lengths[-1]
    return lengths + [rest] * (rest > 0)


def pack(
    spark: SparkSession,
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int = 0,
    capacity: int = 1024,
    with_ids: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece: where it lies in its document and in which sequence.

    ``start`` counts the document's tokens before the piece, ``offset`` the tokens before it
    in its sequence. ``token_ids`` holds the ids (32-bit little-endian) if ``with_ids``, else
    null. A null or empty text is the end id alone. Rows that share a document id, or have
    none, are packed as documents of their own. Other columns are ignored. ``capacity`` must be a power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    shared = spark.sparkContext.broadcast(pieces.SharedTokenizer(pieces.read_tokenizer(tokenizer_path)))

    def encode(batches):
        convert, end = shared.value.encode, pieces.little_endian([end_id])
        worker, ranks = TaskContext.get().partitionId(), Counter()
        for batch in small_batches(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = convert(text or "") + end
                total, start = len(ids) // 4, 0
                for length in cut(total, capacity):
                    own = ids[4 * start : 4 * (start + length)]
                    group = capacity // length
                    rows.append((doc, start, length, zlib.crc32(own), total, group, worker, ranks[group], own if with_ids else None))
                    ranks[group] += 1
                    start += length
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = [c.split()[0] for c in PIECE.split(", ")]
    types = [pa.int64()] * 5 + [pa.int32()] * 2 + [pa.int64(), pa.binary()]
    source = documents.select(F.col(id_column).cast("bigint"), F.col(text_column))
    # Stored once: the ranks below count these very rows.
    laid = stored(spark, source.mapInArrow(encode, PIECE), "packed-pieces")

    # Ranks are dense within a worker; prefix sums over the workers make them dense in the class.
    before = Window.partitionBy("class").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    counts = laid.groupBy("class", "worker").agg(F.count("*").alias("n"))
    counts = counts.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
    counts = stored(spark, counts, "packing-counts")
    # One row per class, at most as many as a sequence has tokens.
    bins = counts.groupBy("class").agg(F.ceil(F.sum("n") / F.col("class")).alias("bins"))
    earlier = Window.orderBy("class").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select("class", F.coalesce(F.sum("bins").over(earlier), F.lit(0)).alias("base"))

    placed = laid.join(counts.join(F.broadcast(bins), "class"), ["class", "worker"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    placed = placed.withColumn("sequence_id", (F.col("base") + F.floor(F.col("rank") / F.col("class"))).cast("bigint"))
    inside = Window.partitionBy("sequence_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(inside), F.lit(0)).cast("bigint").alias("offset"),
        "token_ids",
    )
