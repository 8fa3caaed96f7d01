"""Readers of the raw inputs: staged order, return and manager files, and later sales
files read by header name.

Staging files are pipe-delimited UTF-8 with one header line and no quoting. Columns bind
by position to a fixed schema; a field that does not parse fails the whole read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parsing import (
    clean_order_id,
    lenient_date,
    lenient_postal_code,
    normalize_header,
    strict_integer,
    strict_money,
)
from ledgerline.operators.joins import stored
from ledgerline.schemas import (
    BATCH_RENAMES,
    MANAGER_SCHEMA,
    ORDER_LINE_SCHEMA,
    RETURN_SCHEMA,
)


def _pipe_reader(spark: SparkSession, schema):
    return (
        spark.read.schema(schema)
        .option("sep", "|")
        .option("header", True)
        .option("quote", "")
        .option("escape", "\\")
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def _materialize(df: DataFrame, target: str) -> DataFrame:
    """Write the staged rows, parsing every column, and read them back.

    CSV parsing is lazy and skips pruned columns, so a bad value in a column that a later
    query does not read would go unnoticed. Writing all columns first makes the
    FAILFAST read check every field before anything else uses the staging table.
    """
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def stage_orders(spark: SparkSession, paths: Sequence[str], target: str) -> DataFrame:
    """Append the regional order files into one typed staging table at ``target``.

    Columns bind by position to the 25-column order-line schema; repeated lines stay.
    """
    raw = _pipe_reader(spark, ORDER_LINE_SCHEMA).csv(list(paths))
    return _materialize(raw, target)


def stage_returns(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load the returns file (order id and status) into a staging table at ``target``."""
    return _materialize(_pipe_reader(spark, RETURN_SCHEMA).csv(path), target)


def stage_managers(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load the region-to-manager file into a staging table at ``target``."""
    return _materialize(_pipe_reader(spark, MANAGER_SCHEMA).csv(path), target)


def normalized_names(headers: Sequence[str]) -> list[str]:
    """Loader column names for a later sales file's display headers."""
    names = [normalize_header(h) for h in headers]
    return [BATCH_RENAMES.get(n, n) for n in names]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename a DataFrame's display headers to the loader's column names."""
    return df.toDF(*normalized_names(df.columns))


def header_columns(spark: SparkSession, path: str) -> DataFrame:
    """The loader column name of each header of a comma-separated sales file, by
    1-based position. Only the header line is parsed."""
    headers = spark.read.option("header", True).option("inferSchema", False).csv(path).columns
    rows = [(i + 1, name) for i, name in enumerate(normalized_names(headers))]
    return spark.createDataFrame(rows, "position int, column_name string")


class SalesFile(NamedTuple):
    """One arrived file: its batch number, its path and when it was delivered, in microseconds."""

    batch_id: int
    path: str
    delivered: int


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """The data files at a path, or in the folder that it names, with their times in microseconds."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    named = [(f.getPath(), f.getModificationTime() * 1000) for f in found if f.isFile()]
    return [(p.toString(), time) for p, time in named if p.getName()[0] not in "._"]


def header_line(spark: SparkSession, path: str) -> str:
    """The first line of a file; no more of it is read."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def _address(spark: SparkSession, path: str) -> str:
    """A file's full address, as Spark gives it in ``_metadata.file_path`` but for its slashes."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub("^([a-z0-9]+):/+", r"\1:/", system.makeQualified(file).toUri().toString())


def read_arrived_files(spark: SparkSession, files: Sequence[SalesFile], separator: str = "|") -> DataFrame:
    """The lines of sales files as text fields, with ``batch_id`` and ``loaded_at``.

    Columns bind by header name, so their order may differ. Files with equal headers are read
    together. A line with an odd number of quotes starts a field that holds a line break; only files
    with such a line are read whole by one task, all others are split.
    """
    address = F.regexp_replace("_metadata.file_path", "^([a-z0-9]+):/+", "$1:/")
    lines = spark.read.text([f.path for f in files]).select("value", address.alias("path"))
    odd = F.char_length("value") - F.char_length(F.replace("value", F.lit('"')))
    broken = {r[0] for r in lines.filter(odd % 2 == 1).select("path").distinct().collect()}
    groups: dict[tuple, list[str]] = {}
    addresses = {f.path: _address(spark, f.path) for f in files}
    for file in files:
        whole = addresses[file.path] in broken
        groups.setdefault((header_line(spark, file.path), whole), []).append(file.path)
    known = [(addresses[f.path], f.batch_id, f.delivered) for f in files]
    known = spark.createDataFrame(known, "_path string, batch_id bigint, _time bigint")
    known = known.select("_path", "batch_id", F.timestamp_micros("_time").alias("loaded_at"))
    parts = []
    for (_, whole), paths in groups.items():
        reader = spark.read.option("header", True).option("sep", separator).option("inferSchema", False)
        raw = reader.option("escape", '"').option("multiLine", whole).csv(paths)
        named = raw.select("*", address.alias("_path"))
        parts.append(named.toDF(*normalized_names(raw.columns), "_path"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part, allowMissingColumns=True)
    return found.join(F.broadcast(known), "_path").drop("_path")  # one row per file


def read_batch(lines: DataFrame) -> DataFrame:
    """Type and clean the text fields of later sales lines.

    ``lines`` holds one row per file line with every field as text (plus any extra
    columns such as ``batch_id`` and ``loaded_at``, which pass through). Order ids are
    cleaned, postal codes and dates read leniently, money rounded half away from zero
    to cents, and any other unparsable value fails the job.
    """
    df = normalize_columns(lines)
    typed = {
        "row_id": strict_integer("row_id", "bigint"),
        "order_id": clean_order_id("order_id"),
        "customer_key": strict_integer("customer_key", "bigint"),
        "postal_code": lenient_postal_code("postal_code"),
        "order_date": lenient_date("order_date"),
        "ship_date": lenient_date("ship_date"),
        "quantity_ordered_new": strict_integer("quantity_ordered_new", "int"),
        "discount": strict_money("discount"),
        "unit_price": strict_money("unit_price"),
        "ship_cost": strict_money("ship_cost"),
        "product_base_margin": strict_money("product_base_margin"),
        "profit": strict_money("profit"),
        "sales": strict_money("sales"),
    }
    return df.withColumns(typed)


def coerce_types(lines: DataFrame) -> DataFrame:
    """Postal codes and dates of raw sales lines read leniently (bad values become NULL)."""
    return lines.withColumns(
        {
            "postal_code": lenient_postal_code("postal_code"),
            "order_date": lenient_date("order_date"),
            "ship_date": lenient_date("ship_date"),
        }
    )


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Keep each batch's rows from its latest delivery (largest ``loaded_at``).

    A batch can arrive twice with the same rows; only the last arrival counts. The
    per-batch maximum is stored before the join, so that a large batch is not bound to
    one task by its ``batch_id``.
    """
    latest = lines.groupBy("batch_id").agg(F.max("loaded_at").alias("loaded_at"))
    return lines.join(stored(latest, "latest-deliveries"), ["batch_id", "loaded_at"], "left_semi")
