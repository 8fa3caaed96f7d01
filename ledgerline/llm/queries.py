"""The corpus jobs over a folder of Parquet tables: documents, pages and benchmark.

Each takes (spark, folder) and returns a DataFrame. Tokenizer files come from TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import decontaminate, language_id, line_dedup, mixing, near_dup, packing, token_count, token_files, url_filter, whitening
from ledgerline.llm.common import stored
from ledgerline.llm.pieces import tokenizer_file
from ledgerline.session import fresh_folder

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
# Names of advertising, spam, gambling and adult sites.
UNWANTED_SITES = ["ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"]
BLOCKED_DOMAINS = [f"{site}.example.{top}" for site in UNWANTED_SITES for top in ("com", "net", "org")]
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = [5, 2, 1]  # in turn, by source name
MAX_EPOCHS = 3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the URL filter on every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(spark, pages, URL_RULES, BLOCKED_DOMAINS).select("page_id", "host", "path", "rule", "verdict")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document after lines that repeat across documents are removed."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    left = line_dedup.drop_repeated_lines(spark, documents)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in the packed training sequences."""
    placed = packing.pack(spark, _table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=CONTEXT_TOKENS)
    return placed.drop("token_ids")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context."""
    count = token_count.token_counter(spark, tokenizer_file("byte_bpe_50k.json"))
    counted = _table(spark, folder, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), count(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_dup.near_duplicates(spark, _table(spark, folder, "documents"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as it stands in freshly written token files, in ascending document id."""
    files = fresh_folder(spark, "token-files")
    token_files.write_token_files(spark, _table(spark, folder, "documents"), files, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, files, with_ids=False).drop("token_ids")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from models that never saw the held-out quarter."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    models = language_id.train(spark, documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.predictor(spark, models)(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain a benchmark item, with the item and how much of it they hold."""
    return decontaminate.contaminated(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a training mix takes, with sources weighted 5, 2, 1 in turn
    by name and none repeated more than three times."""
    documents = _table(spark, folder, "documents").select("doc_id", "source", mixing.words(F.col("text")).alias("size"))
    documents = stored(spark, documents, "document-sizes")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    turn = (F.row_number().over(by_name) - 1) % len(SOURCE_WEIGHTS)
    weights = documents.select("source").distinct().withColumn("weight", F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), turn + 1))
    return mixing.mix(spark, documents, weights, MAX_EPOCHS).select("doc_id", "size", "source_size", "target", "taken")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the 16 directions of most variance, scaled to unit variance.

    Entries are counted in steps of 1/64 from -15,625, which makes sums exact. Embeddings that
    are null or hold a null, infinite or undefined entry are left out.
    """
    usable = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("bigint") + 1_000_000)
    rows = _table(spark, folder, "embeddings").where(usable).select("vec_id", steps.alias("x"))
    model = whitening.fit(spark, rows)
    white = whitening.whiten(spark, rows, model)
    explained = [] if model is None else [float(v / model.trace) for v in model.values]
    long = white.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return long.select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("i") + 1).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
