"""Reading the input tables of one data folder (one Parquet table per name)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

LOAD_TABLES = ("order_lines", "order_returns", "region_managers")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables of ``folder`` that a full load reads: order lines, returns and managers."""
    return {name: read_table(spark, folder, name) for name in LOAD_TABLES}


def input_state(spark: SparkSession, folder: str, names: Sequence[str]) -> tuple:
    """Names, sizes and times of the files behind the named tables, to notice new input."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        for status in path.getFileSystem(conf).listStatus(path):
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))
