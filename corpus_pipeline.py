"""A corpus pipeline from raw documents to packed training sequences.

Each stage takes (spark, documents, folder) and works on all that the one before it kept.
``folder`` holds the tables that a stage needs beside the documents.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontaminate, language_id, line_dedup, near_dup, packing
from ledgerline.llm.common import free_name, stored
from ledgerline.llm.pieces import tokenizer_file


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those that no language model takes for its own.

    If no document has a label, there is no model, and every document with a letter stays.
    """
    models = language_id.train(spark, docs)
    return docs.where(language_id.predictor(spark, models)(F.col("text"))["accepted"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has; ``n_chars`` follows the new text.

    A document that keeps less than a fifth of its characters is a copy of earlier ones by the same
    measure as near-duplicates (four fifths alike). It goes as a whole, as its remains say nothing. Texts
    that lose no line stay as they are, null and empty ones included.
    """
    before = free_name(docs, "chars_before")
    left = line_dedup.drop_repeated_lines(spark, docs.withColumn(before, F.char_length("text")))
    left = left.where((F.col("n_dropped") == 0) | (F.char_length("text") * 5 >= F.col(before))).select(*docs.columns)
    return left.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else left


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_dup.drop_near_duplicates(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.remove_contaminated(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of the remaining documents into sequences of 1024."""
    return packing.pack(spark, docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True)


def in_small_batches(stage):
    """The stage with texts passed to Python workers in batches of 8 MB. Spark's own limit is eight times
    that, and an executor holds several copies of a batch for each of its cores."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
        return stage(spark, docs, sf_dir)

    return run_stage


STAGES = [
    ("language_id", in_small_batches(keep_known_languages)),
    ("line_dedup", in_small_batches(drop_repeated_lines)),
    ("near_dedup", in_small_batches(drop_near_duplicates)),
    ("decontamination", in_small_batches(drop_benchmark_leaks)),
    ("packing", in_small_batches(pack_sequences)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name)
    return docs
