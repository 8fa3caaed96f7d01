"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a derived lookup once under the shared work folder and read it back.

    Used for the grouped or distinct side of a join with large inputs. The planner then
    knows the lookup's size and broadcasts it only under its own threshold. Above that it
    joins two plain scans, so adaptive execution can split a key that holds a large share of
    the rows, which it cannot do when one side is an aggregate.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, name)
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
