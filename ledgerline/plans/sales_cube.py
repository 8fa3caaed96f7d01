"""The dashboard's measures for every mix of month, region, category and segment, with subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.labels import fold
from ledgerline.operators.joins import stored
from ledgerline.plans.star import star
from ledgerline.plans.warehouse import WAREHOUSE_SQL, Warehouse

LEVELS = ["month_start", "region", "product_category", "customer_segment"]


def _cells(mixes: Column) -> Column:
    """The distinct cube cells that an array of mixes falls in: each mix with every choice of
    levels summed over. ``kept`` tells a summed level from a missing label."""
    choices = F.array(*[F.lit(i) for i in range(2 ** len(LEVELS))])

    def cell(mix: Column, kept: Column) -> Column:
        held = [F.when(kept.bitwiseAND(1 << i) != 0, mix[c]).alias(c) for i, c in enumerate(LEVELS)]
        return F.struct(kept.alias("kept"), *held)

    return F.array_distinct(F.flatten(F.transform(choices, lambda kept: F.transform(mixes, lambda mix: cell(mix, kept)))))


def sales_cube(wh: Warehouse) -> DataFrame:
    """One row per mix that has lines and per subtotal; a level that is summed over is NULL.

    Distinct counts do not add up, so each order and customer first gathers the few mixes it has
    lines in and then counts once in every cell that covers one of them. Fact lines are shuffled
    once, and never copied for each of the 16 groupings.
    """
    labels = [F.trunc("order_date", "month").alias("month_start"), *[fold(c).alias(c) for c in LEVELS[1:]]]
    lines = star(wh, ["place", "product", "customer"]).select(F.struct(*labels).alias("mix"), "order_id", "customer_id", "sales", "profit")
    sums = [F.count(F.lit(1)).alias("line_count"), F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit")]
    per_order = stored(lines.groupBy("mix", "order_id", "customer_id").agg(*sums), "cube-orders")

    totals = per_order.groupBy("mix").agg(*[F.sum(c).alias(c) for c in ("line_count", "total_sales", "total_profit")])
    totals = totals.select(F.explode(_cells(F.array("mix"))).alias("cell"), "line_count", "total_sales", "total_profit")
    parts = [totals]
    for column, count in [("order_id", "order_count"), ("customer_id", "customer_count")]:
        mixes = per_order.filter(F.col(column).isNotNull()).groupBy(column).agg(F.collect_set("mix").alias("mixes"))
        parts.append(mixes.select(F.explode(_cells(F.col("mixes"))).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias(count)))
    every = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    summed = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)
    counts = [summed(c, "bigint") for c in ("line_count", "order_count", "customer_count")]
    cube = every.groupBy("cell").agg(*counts, summed("total_sales", "decimal(20,2)"), summed("total_profit", "decimal(20,2)"))
    return cube.select(*[F.col(f"cell.{c}").alias(c) for c in LEVELS], *cube.columns[1:])


# --------------------------------------------------------------------- check SQL

SALES_CUBE_SQL = WAREHOUSE_SQL + """
SELECT month_start, region, product_category, customer_segment, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(sales), 0) AS total_sales, coalesce(sum(profit), 0) AS total_profit
FROM (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, lower(trim(region)) AS region,
         lower(trim(product_category)) AS product_category, lower(trim(customer_segment)) AS customer_segment,
         order_id, customer_id, sales, profit
  FROM star
) GROUP BY CUBE (month_start, region, product_category, customer_segment)
"""
