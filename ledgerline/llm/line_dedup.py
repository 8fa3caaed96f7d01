"""Removal of lines that repeat across documents; the first document keeps its lines.

Only hashes of lines are shuffled. They are range-partitioned by hash, document and position,
so a line that a third of all documents share is spread over many tasks. Each task
streams its sorted rows and knows a hash's first document from the row that opens its run;
for a run that began in an earlier partition, one small row per partition hands it on.
The result is a compressed bitmap of kept lines per document, which is applied to the text.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.common import free_name, piecewise, small_batches, stored

OUTER = b" \t\n\x0b\x0c\r"


def line_hashes(min_chars: int):
    """Turns batches of (doc, version, text) into one row per line that may repeat."""

    def hashes(batches):
        for batch in small_batches(batches):
            docs, versions, positions, digests = [], [], [], []
            for doc, version, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                for position, line in enumerate(text.encode().split(b"\n")):
                    key = line.strip(OUTER).lower()  # bytes: only A-Z are lower-cased
                    if len(key) >= 4 * min_chars or len(key) >= min_chars and len(key.decode()) >= min_chars:
                        docs.append(doc)
                        versions.append(version)
                        positions.append(position)
                        digests.append(xxhash.xxh3_128_digest(key))
            both = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(both[:, 0])), pa.array(np.ascontiguousarray(both[:, 1])), pa.array(docs, pa.int64()), pa.array(versions, pa.int64()), pa.array(positions, pa.int32())],
                ["high", "low", "doc", "version", "position"],
            )

    return hashes


def first_documents(summaries) -> dict[int, tuple[int, int, int]]:
    """For each partition, the hash that may run on into it and that hash's first document."""
    carried, running = {}, None
    for row in sorted(summaries, key=lambda r: r["part"]):
        if running is not None:
            carried[row["part"]] = running
        last = (row["last"]["high"], row["last"]["low"])
        if running is None or last != running[:2]:
            running = (*last, ~row["last"]["inverse"])
    return carried


def repeats(carried: dict[int, tuple[int, int, int]]):
    """Streams sorted rows and returns those whose line an earlier document holds."""

    def stream(batches):
        state = None
        for batch in batches:
            if not batch.num_rows:
                continue
            high, low, doc, version, position = (batch.column(i).to_numpy() for i in range(5))
            if state is None:
                state = carried.get(batch.column(5)[0].as_py(), (~high[0], low[0], doc[0]))
            opens = np.ones(len(doc), bool)
            opens[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
            opens[0] = (high[0], low[0]) != state[:2]
            run = np.maximum.accumulate(np.where(opens, np.arange(len(doc)), -1))
            first = np.where(run < 0, state[2], doc[run])
            state = (high[-1], low[-1], first[-1])
            drop = doc != first
            yield pa.RecordBatch.from_arrays([pa.array(x[drop]) for x in (doc, version, position)], ["doc", "version", "position"])

    return stream


@F.arrow_udf(T.BinaryType())
def kept_bitmap(dropped: pa.Array) -> pa.Array:
    """A compressed bitmap with a bit per line up to the last dropped one, set where it is kept."""
    maps = []
    for positions in dropped.to_pylist():
        keep = np.ones(max(positions) // 8 * 8 + 8, bool)  # whole bytes, so that no padding reads as dropped
        keep[positions] = False
        maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
    return pa.array(maps, pa.binary())


@F.arrow_udf(T.StructType().add("text", T.StringType()).add("n_lines", T.LongType()).add("n_dropped", T.LongType()))
def keep_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    """Applies the bitmaps; lines past a bitmap's end are kept."""
    return piecewise(apply_bitmaps, texts, bitmaps)


def apply_bitmaps(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    """Each text less the lines that its bitmap drops, with its number of lines before and dropped."""
    kept, totals, dropped = [], [], []
    for text, bitmap in zip(texts.to_pylist(), bitmaps.to_pylist()):
        lines = (text or "").split("\n")
        if bitmap is not None:
            keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[: len(lines)].tolist()
            left = [line for line, k in zip(lines, keep) if k] + lines[len(keep) :]
            text = "\n".join(left)
        kept.append(text)
        totals.append(len(lines))
        dropped.append(len(lines) - len(left) if bitmap is not None else 0)
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())], ["text", "n_lines", "n_dropped"])


def line_bitmaps(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 10) -> DataFrame:
    """The kept-line bitmap of each document that loses a line: (doc, version, kept).

    ``version`` is a hash of the text, so that rows sharing an id do not mix their positions.
    """
    source = documents.select(F.col(id_column).cast("bigint").alias("doc"), F.xxhash64(text_column).alias("version"), F.col(text_column).alias("text"))
    source = source.where("doc is not null and text is not null")
    lines = stored(spark, source.mapInArrow(line_hashes(min_chars), "high bigint, low bigint, doc bigint, version bigint, position int"), "line-hashes")
    order = ["high", "low", "doc", "version", "position"]
    # A reliable checkpoint keeps the partitions as they are for the two passes that follow.
    ranged = lines.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    ranged = ranged.withColumn("part", F.spark_partition_id())
    last = F.max(F.struct("high", "low", F.bitwise_not("doc").alias("inverse"))).alias("last")
    carried = first_documents(ranged.groupBy("part").agg(last).collect())  # one row per partition
    dropped = ranged.mapInArrow(repeats(carried), "doc bigint, version bigint, position int")
    return dropped.groupBy("doc", "version").agg(kept_bitmap(F.array_sort(F.collect_set("position"))).alias("kept"))


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 10) -> DataFrame:
    """The documents with repeated lines removed, plus ``n_lines`` before and ``n_dropped``.

    A line is compared without outer white space and with A-Z lower-cased. Lines of at least
    ``min_chars`` characters that two documents hold stay only in the document with the smallest
    id, with all their repeats there. A null text stays null and counts one line. Documents
    without an id keep all lines and take none from others. Rows that share an id count as one
    document. All other columns pass through; an input column named like one of the two
    counts is replaced.
    """
    maps = line_bitmaps(spark, documents, id_column, text_column, min_chars)
    doc, version, kept, result = (free_name(documents, n) for n in ("own_id", "own_version", "own_kept", "own_result"))
    maps = maps.toDF(doc, version, kept)
    marked = documents.join(maps, (F.col(id_column).cast("bigint") == F.col(doc)) & (F.xxhash64(text_column) == F.col(version)), "left")
    marked = marked.withColumn(result, keep_lines(F.col(text_column), F.col(kept)))
    columns: list[Column] = [F.col(f"{result}.text").alias(c) if c == text_column else F.col(c) for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return marked.select(*columns, f"{result}.n_lines", f"{result}.n_dropped")
