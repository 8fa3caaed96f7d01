"""Small helpers that the corpus operators share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import fresh_folder

AT_ONCE = 1000  # so many texts of an Arrow batch lie in a worker's memory as Python strings at a time


def stored(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write a table once under the shared work folder and read it back.

    Later steps then start from files that every executor can reach, so a lost executor
    costs a re-read, never a re-run of what made the table. The planner also sees a plain
    scan whose size it knows and whose join keys it may split when they are skewed.
    """
    folder = fresh_folder(spark, name)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def free_name(frame: DataFrame, base: str) -> str:
    """A column name that the table does not use yet, whatever columns it brings."""
    taken = {c.lower() for c in frame.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def partitions(spark: SparkSession) -> int:
    """How many partitions the session gives to a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def small_batches(batches):
    """The rows of Arrow batches in batches of at most ``AT_ONCE``, so that long texts take little memory."""
    for batch in batches:
        for low in range(0, batch.num_rows, AT_ONCE):
            yield batch.slice(low, AT_ONCE)


def piecewise(convert, *columns: pa.Array) -> pa.Array:
    """Applies a function of Arrow arrays to ``AT_ONCE`` of their rows at a time."""
    lows = range(0, max(1, len(columns[0])), AT_ONCE)
    return pa.concat_arrays([convert(*[c.slice(low, AT_ONCE) for c in columns]) for low in lows])
