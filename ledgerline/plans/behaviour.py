"""What customers buy together, and how they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.labels import fold
from ledgerline.operators.joins import stored
from ledgerline.operators.keys import surrogate_keys
from ledgerline.plans.incremental import LOADED_BATCH_LINES_SQL
from ledgerline.plans.star import money_sum
from ledgerline.plans.warehouse import WAREHOUSE_SQL, Warehouse


def bought_together(wh: Warehouse) -> DataFrame:
    """Pairs of products that at least one order holds together, with their lift over chance.

    Products are told apart by name. They are numbered in name order, so that orders gather and
    compare short numbers instead of long names. Pairs are formed within one order only.
    """
    products = wh.table("dim_product").select("product_id", fold("product_name").alias("name")).where("name is not null")
    names = stored(surrogate_keys(products.select("name").distinct(), ["name"], "number"), "product-names")
    numbers = stored(products.join(names, "name").select("product_id", "number"), "product-numbers")
    lines = wh.fact.select("order_id", "product_id").where("order_id is not null")
    baskets = lines.join(numbers, "product_id", "left").groupBy("order_id").agg(F.array_sort(F.collect_set("number")).alias("held"))
    baskets = stored(baskets, "baskets")
    orders = baskets.count()

    alone = stored(baskets.select(F.explode("held").alias("number")).groupBy("number").agg(F.count(F.lit(1)).alias("orders")), "orders-per-product")
    alone = stored(alone.join(names, "number"), "product-orders")
    later = lambda held, i: F.slice(held, i + 2, F.size(held))
    pairs = F.flatten(F.transform("held", lambda a, i: F.transform(later(F.col("held"), i), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    pairs = baskets.select(F.explode(pairs).alias("pair")).groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("order_count"))
    found = pairs.join(alone.toDF("a", "orders_a", "product_a"), "a").join(alone.toDF("b", "orders_b", "product_b"), "b")
    lift = F.col("order_count").cast("double") * F.lit(orders) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return found.select("product_a", "product_b", "order_count", "orders_a", "orders_b", lift.alias("lift"))


def customer_cohorts(wh: Warehouse) -> DataFrame:
    """Customers of each first-order month that ordered again in later months, and what they spent.

    Lines are reduced to one row per customer, month and order before anything else, so a customer
    with a large share of all lines never meets in one task.
    """
    customers = wh.table("dim_customer").select("customer_id", "customer_key")
    dated = wh.fact.where("order_date is not null").join(customers, "customer_id", "left")
    month = F.trunc("order_date", "month").alias("month")
    orders = stored(dated.groupBy("customer_key", month, "order_id").agg(F.sum("sales").alias("sales")), "customer-orders")
    first = stored(orders.groupBy("customer_key").agg(F.min("month").alias("cohort_month")), "first-months")
    joined = orders.join(first.withColumnRenamed("customer_key", "_key"), F.col("customer_key").eqNullSafe(F.col("_key")))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    cells = ["cohort_month", "months_later"]
    joined = joined.select("cohort_month", later, "customer_key", "order_id", "sales")

    sales = joined.groupBy(*cells).agg(F.coalesce(money_sum("sales"), F.lit(0)).cast("decimal(20,2)").alias("total_sales"))
    counts = {}
    for column, name in [("customer_key", "customer_count"), ("order_id", "order_count")]:
        distinct = joined.select(*cells, column).where(F.col(column).isNotNull()).distinct()
        counts[name] = distinct.groupBy(*cells).agg(F.count(F.lit(1)).alias(name))
    size = first.where("customer_key is not null").groupBy("cohort_month").agg(F.count(F.lit(1)).alias("_size"))
    found = sales.join(counts["customer_count"], cells, "left").join(counts["order_count"], cells, "left").join(size, "cohort_month", "left")
    return found.select(
        *cells, *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "total_sales",
        (F.coalesce("customer_count", F.lit(0)) / F.col("_size")).alias("retention"),
    )


# --------------------------------------------------------------------- check SQL

ALL_LINES_SQL = f"""
  SELECT * FROM ({WAREHOUSE_SQL} SELECT order_id, product_name, customer_key, order_date, sales FROM star)
  UNION ALL SELECT order_id, product_name, customer_key, order_date, sales FROM ({LOADED_BATCH_LINES_SQL})
"""
BOUGHT_TOGETHER_SQL = f"""
WITH held AS (
  SELECT DISTINCT order_id, lower(trim(product_name)) AS p FROM ({ALL_LINES_SQL}) WHERE order_id IS NOT NULL
),
alone AS (SELECT p, count(*) AS n FROM held GROUP BY p),
pairs AS (
  SELECT a.p AS product_a, b.p AS product_b, count(*) AS order_count
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.p < b.p GROUP BY ALL
)
SELECT product_a, product_b, order_count, x.n AS orders_a, y.n AS orders_b,
       CAST(order_count AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN alone x ON x.p = product_a JOIN alone y ON y.p = product_b
"""
CUSTOMER_COHORTS_SQL = f"""
WITH dated AS (SELECT *, date_trunc('month', order_date) AS m FROM ({ALL_LINES_SQL}) WHERE order_date IS NOT NULL),
first AS (SELECT customer_key AS k, min(m) AS cohort FROM dated GROUP BY 1),
sizes AS (SELECT cohort AS c, count(*) AS size FROM first GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(datediff('month', cohort, m) AS INTEGER) AS months_later,
       count(DISTINCT customer_key) AS customer_count, count(DISTINCT order_id) AS order_count,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(20,2)) AS total_sales, count(DISTINCT customer_key) / any_value(size) AS retention
FROM dated JOIN first ON customer_key = k JOIN sizes ON cohort = c GROUP BY 1, 2
"""
