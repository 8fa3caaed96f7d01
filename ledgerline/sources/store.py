"""The warehouse store: Parquet tables under one folder, plus catalog registration.

Layout of a warehouse folder::

    <table>/                           dimensions, calendar and full-load rejects
    fact_sales/batch_id=<b>/delivery=<d>/order_month=<yyyymm>/   the full load is batch 0, 'base'
    member_totals/batch_id=<b>/delivery=<d>/             sums of those lines per dimension member
    batch_rejects/batch_id=<b>/delivery=<d>/
    batch_commits/                     one row per delivery that readers may see, with its last line id
    late_returns/                      orders returned after their lines were stored

A later batch writes its facts into a new ``delivery`` folder and then appends a commit
row. Readers see the full load plus, per batch, only the latest committed delivery, so a
re-delivered or re-applied batch replaces its own lines without deleting files, and a
load that stops between the two writes leaves nothing visible. A change to what a delivery
shows (repaired rejects) is a new revision, published the same way. Late returns are a list
that readers join, so no stored line is rewritten for them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import FACT_COLUMNS

BASE_BATCH, BASE_DELIVERY = 0, "base"
PARTS = ["batch_id", "delivery"]
# Which column of a commit says that readers take a table's lines from the delivery.
SHOWN_BY = {"fact_sales": "facts", "member_totals": "facts", "batch_rejects": "rejects"}

# Columns of the tables that lie in folders by delivery: such a table has no file while it has no row.
_PART_COLUMNS = "batch_id bigint, delivery string"
DELIVERED_COLUMNS = {
    "fact_sales": "line_id bigint, order_id bigint, product_id bigint, ship_mode_id bigint, order_priority_id bigint, "
    "customer_id bigint, organized_region_id bigint, region_id bigint, profit decimal(10,2), sales decimal(10,2), "
    "ship_date date, is_returned int, unit_price decimal(10,2), order_date date, ship_cost decimal(10,2), "
    f"discount decimal(10,2), quantity_ordered_new int, source_row_id bigint, {_PART_COLUMNS}, order_month int",
    "member_totals": "member_key string, member_id bigint, line_count bigint, order_lines bigint, delivery_days bigint, "
    "delivery_days_n bigint, discount decimal(20,2), discount_n bigint, ship_cost decimal(20,2), ship_cost_n bigint, "
    f"profit decimal(20,2), sales decimal(20,2), {_PART_COLUMNS}",
}


def month_number(day: str | Column) -> Column:
    """A date's month as a number such as 201506, by which fact lines are stored."""
    return F.year(day) * 100 + F.month(day)


@dataclass
class WarehouseStore:
    """Paths and readers of one warehouse folder."""

    spark: SparkSession
    location: str

    def path(self, table: str) -> str:
        return f"{self.location.rstrip('/')}/{table}"

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
        """Write a new table; fails if it already exists."""
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))

    def append(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
        """Add rows to a table without touching existing files."""
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        if table in DELIVERED_COLUMNS and not self.exists(f"{table}/batch_id=*"):
            return self.spark.createDataFrame([], DELIVERED_COLUMNS[table])
        reader = self.spark.read.schema(DELIVERED_COLUMNS[table]) if table in DELIVERED_COLUMNS else self.spark.read
        return reader.parquet(self.path(table))

    def delivered_lines(self, suffix: str) -> DataFrame:
        """Fact lines in deliveries that end with the suffix. Only their folders are listed, however
        many deliveries the warehouse holds."""
        folders = f"fact_sales/batch_id=*/delivery=*{suffix}"
        if not self.exists(folders):
            return self.spark.createDataFrame([], DELIVERED_COLUMNS["fact_sales"])
        reader = self.spark.read.schema(DELIVERED_COLUMNS["fact_sales"]).option("basePath", self.path("fact_sales"))
        return reader.parquet(self.path(folders))

    def exists(self, table: str) -> bool:
        """Whether a table's folder exists; a ``*`` stands for any text."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.globStatus(hpath))

    def write_facts(self, lines: DataFrame, gather: bool = True) -> int:
        """Add fact lines in folders by batch, delivery and order month, sorted by order date.
        Returns their highest line id, 0 without lines.

        ``gather`` brings the lines of a folder together first, which keeps its files few. Without
        it no line moves, and each task adds a file to every folder that it has lines for.
        """
        written, layout = Observation(), [*PARTS, "order_month"]
        laid = lines.withColumn("order_month", month_number("order_date"))
        laid = laid.hint("rebalance", *layout) if gather else laid
        laid = laid.sortWithinPartitions(*layout, "order_date").observe(written, F.max("line_id").alias("last"))
        self.append(laid, "fact_sales", partition_by=layout)
        return written.get["last"] or 0

    def commit(self, deliveries: DataFrame, last_line_id: int, table: str = "batch_commits") -> None:
        """Show deliveries (batch_id, loaded_at, delivery, revision, facts, rejects) to readers."""
        stamped = deliveries.select(
            "batch_id", "loaded_at", "delivery", "revision", "facts", "rejects",
            F.lit(last_line_id).cast("bigint").alias("last_line_id"),
            F.current_timestamp().alias("committed_at"),
        )
        self.append(stamped.coalesce(1), table)

    def commit_base(self, last_line_id: int) -> None:
        """Note the full load's own lines, with which the commit table starts."""
        base = self.spark.range(1).select(
            F.lit(BASE_BATCH).cast("bigint").alias("batch_id"),
            F.timestamp_seconds(F.lit(0)).alias("loaded_at"),
            F.lit(BASE_DELIVERY).alias("delivery"),
            F.lit(0).alias("revision"),
            F.lit(True).alias("facts"),
            F.lit(False).alias("rejects"),
        )
        self.commit(base, last_line_id, "base_commit")

    def open_commits(self) -> None:
        """Start the commit table with the full load, unless it exists."""
        if not self.exists("batch_commits"):
            self.write(self.read("base_commit"), "batch_commits")

    def last_line_id(self) -> int:
        """The highest line id that any delivery was given, from the commits alone."""
        return self.read("batch_commits").agg(F.max("last_line_id")).first()[0]

    def committed_deliveries(self) -> DataFrame:
        """The visible deliveries of each batch: the last revision of its latest delivery,
        one row per part in which it arrived. Needs ``open_commits``."""
        commits = self.read("batch_commits")
        last = commits.groupBy("batch_id").agg(F.max(F.struct("loaded_at", "revision")).alias("_last"))
        return commits.join(last.select("batch_id", "_last.*"), ["batch_id", "loaded_at", "revision"], "left_semi")

    def visible_parts(self, table: str, batches: Sequence[int] | None = None) -> DataFrame:
        """Rows of a batch-partitioned table that readers may see, of all or of some batches
        (none if the table was never written).

        Committed (batch_id, delivery) pairs are joined to the table on its partition
        columns, so folders of other deliveries are pruned when the query runs. Folders of
        other batches are never listed in the plan.
        """
        if not self.exists(table):
            return self.spark.createDataFrame([], "batch_id bigint, row_id bigint, delivery string")
        raw = self.read(table)
        if batches is not None:
            raw = raw.filter(F.col("batch_id").isin([int(b) for b in batches]))
        if not self.exists("batch_commits"):
            return raw.filter((F.col("batch_id") == BASE_BATCH) & (F.col("delivery") == BASE_DELIVERY))
        shown = self.committed_deliveries().filter(SHOWN_BY[table]).select(*PARTS)
        return raw.join(shown, PARTS, "left_semi")

    def fact(self, months: tuple[Column | None, Column | None] = (None, None), batches: Sequence[int] | None = None) -> DataFrame:
        """Visible fact lines, with the fact's columns plus ``batch_id`` and ``source_row_id``.

        ``months`` bounds the order months that are read (see ``month_number``). The list of late
        returns has one row per order, so the planner drops its join where no flag is read.
        """
        lines = self.visible_parts("fact_sales", batches)
        first, last = months
        lines = lines if first is None else lines.filter(F.col("order_month") >= first)
        lines = lines if last is None else lines.filter(F.col("order_month") <= last)
        if self.exists("late_returns"):
            late = self.read("late_returns").groupBy("order_id").agg(F.lit(1).alias("_late"))
            lines = lines.join(late, "order_id", "left").withColumn("is_returned", F.coalesce("_late", "is_returned"))
        return lines.select(*FACT_COLUMNS, F.col("batch_id").cast("bigint").alias("batch_id"), "source_row_id")


def register_catalog(spark: SparkSession, store: WarehouseStore, database: str, tables: list[str]) -> None:
    """Expose the written tables as catalog tables of ``database``.

    Tables are external (they point at the store's folders), so re-registering a
    table after a reload only re-points it.
    """
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{store.path('_catalog')}'"
    )
    for table in tables:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
        spark.sql(
            f"CREATE TABLE `{database}`.`{table}` USING parquet LOCATION '{store.path(table)}'"
        )
        if table == "fact_sales":
            spark.sql(f"ALTER TABLE `{database}`.`{table}` RECOVER PARTITIONS")


def load_warehouse(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Open a registered warehouse: list its base tables, skipping views, and scan each."""
    found = {}
    for t in spark.catalog.listTables(database):
        if t.isTemporary or (t.tableType or "").upper() == "VIEW":
            continue
        found[t.name] = spark.table(f"`{database}`.`{t.name}`")
    return found
