"""Surrogate keys and canonical members.

Dense ids are assigned in the sort order of a natural key without a single-partition
window: the rows are range-partitioned and sorted on the key, each row takes its
position inside its partition, and each partition adds the row count of all partitions
before it. The numbered rows are checkpointed so the ids stay fixed however often the
result is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _sort_keys(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def surrogate_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``df`` start, start+1, ... in the order of ``order_by``.

    ``order_by`` should identify a row (ties get distinct but arbitrary ids). NULLs sort
    last. ``start`` may be a literal or a one-value Column expression such as a scalar
    subquery. The only data on one node is the per-partition row count table, whose size
    is the number of partitions. Without ``partitions`` their number follows the data, so a few
    new members make one small file and not one per shuffle partition.
    """
    checkpoint_root(df.sparkSession)
    keys = _sort_keys(order_by)
    numbered = (
        df.repartitionByRange(*([partitions] if partitions else []), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mono"), _POSITION_BITS)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mono").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        numbered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (start_col + F.col("_offset") + position).cast("bigint"))
        .drop("_part", "_offset", "_mono")
    )


def canonical_members(
    dim: DataFrame,
    keys: Sequence[str | Column],
    id_col: str,
    prefer: Sequence[Column] = (),
) -> DataFrame:
    """One member per natural key: the first by ``prefer`` then the lowest id.

    ``keys`` are the natural-key expressions (usually folded labels). Groups are small
    (the variants of one key), and Spark limits each group to its first row
    (WindowGroupLimit) before the window runs.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    named = [c.alias(f"_nk{i}") for i, c in enumerate(key_cols)]
    with_keys = dim.select("*", *named)
    order = Window.partitionBy(*[f"_nk{i}" for i in range(len(key_cols))]).orderBy(
        *prefer, F.col(id_col).asc()
    )
    return (
        with_keys.withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") == 1)
        .drop("_rank", *[f"_nk{i}" for i in range(len(key_cols))])
    )


def next_id_start(dim: DataFrame, id_col: str) -> int:
    """One more than the largest id of ``dim`` (1 for an empty table)."""
    top = dim.agg(F.max(id_col)).first()[0]
    return int(top or 0) + 1
