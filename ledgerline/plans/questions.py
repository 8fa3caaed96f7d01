"""Business questions and reporting views over the warehouse.

Each function takes a ``Warehouse`` and returns a lazy DataFrame. Top-k results sort on
the measure and then on the group key, so ties are broken the same way every time;
Spark plans ``orderBy().limit()`` as a top-k that keeps k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.labels import equals_ci
from ledgerline.functions.numeric import rounded_mean
from ledgerline.plans.star import lines_of, member_totals, money_sum, orders, star, stored_totals
from ledgerline.plans.warehouse import WAREHOUSE_SQL, Warehouse

# ------------------------------------------------------------------------------ views

ORDERS_BY_REGION_COLUMNS = [
    "order_priority_id",
    "organized_region_id",
    "manager_id",
    "region_id",
    "order_id",
    "customer_name",
    "order_priority",
    "discount",
    "unit_price",
    "ship_cost",
    "product_name",
    "product_category",
    "product_subcategory",
    "product_container",
    "region",
    "country",
    "state_or_province",
    "sales",
    "profit",
    "order_date",
    "ship_date",
    "is_returned",
]


def orders_by_region(wh: Warehouse, view_name: str | None = "orders_by_region") -> DataFrame:
    """Every fact line with its priority, customer, product, place and sales-region
    labels; registered as a replaceable temporary view when ``view_name`` is given."""
    df = star(wh, ["priority", "customer", "product", "place", "sales_region"]).select(*ORDERS_BY_REGION_COLUMNS)
    if view_name:
        df.createOrReplaceTempView(view_name)
        return df.sparkSession.table(view_name)
    return df


def orders_with_managers(wh: Warehouse, view_name: str | None = "orders_with_managers") -> DataFrame:
    """orders_by_region plus the manager name of each line's sales region."""
    base = orders_by_region(wh)
    managers = wh.table("dim_manager").select("manager_id", "manager_name")
    df = base.join(managers, "manager_id", "left").select(
        "order_id",
        "order_priority",
        "product_subcategory",
        "state_or_province",
        "region",
        "sales",
        "profit",
        "order_date",
        "is_returned",
        "manager_name",
    )
    if view_name:
        df.createOrReplaceTempView(view_name)
        return df.sparkSession.table(view_name)
    return df


def customer_totals(wh: Warehouse) -> DataFrame:
    """Summed discount rates, profit and sales per customer member, largest sales first."""
    keys = ["customer_key", "customer_name", "customer_segment"]
    return (
        stored_totals(wh, "customer")
        .groupBy(*keys)
        .agg(
            money_sum("discount").alias("total_discount"),
            money_sum("profit").alias("total_profit"),
            money_sum("sales").alias("total_sales"),
        )
        .orderBy(F.col("total_sales").desc(), *[F.col(k).asc() for k in keys])
    )


# -------------------------------------------------------------------------- questions


def top_customers_in_region(wh: Warehouse, region: str = "East", n: int = 3) -> DataFrame:
    """The n customer members with the most sales among lines shipped to ``region``."""
    keys = ["customer_key", "customer_name", "customer_segment"]
    shipped = lines_of(wh, "place", equals_ci("region", region))
    per_order = member_totals(
        wh, ["customer"], {"_s": F.sum("sales"), "_p": F.sum("profit")}, shipped, extra_keys=["order_id"]
    )
    return (
        per_order.groupBy(*keys)
        .agg(
            orders().alias("order_count"),
            money_sum("_s").alias("total_sales"),
            money_sum("_p").alias("total_profit"),
        )
        .orderBy(F.col("total_sales").desc(), *[F.col(k).asc() for k in keys])
        .limit(n)
    )


def top_subcategories(wh: Warehouse, n: int = 3) -> DataFrame:
    """The n subcategories with the most lines, with their sales and profit."""
    return (
        stored_totals(wh, "product")
        .groupBy("product_subcategory")
        .agg(
            F.sum("order_lines").cast("bigint").alias("line_count"),
            money_sum("sales").alias("total_sales"),
            money_sum("profit").alias("total_profit"),
        )
        .orderBy(F.col("line_count").desc(), F.col("product_subcategory").asc())
        .limit(n)
    )


def monthly_large_lines(wh: Warehouse, min_quantity: int = 10) -> DataFrame:
    """Per month number, rounded mean margin, profit and sales of lines with quantity
    above ``min_quantity`` and sales above the mean sales of the whole fact."""
    fact = wh.fact
    mean_sales = fact.agg(F.sum("sales") / F.count("sales")).scalar()
    base = star(wh, ["product"], fact)
    large = base.filter((F.col("quantity_ordered_new") > min_quantity) & (F.col("sales") > mean_sales))
    return (
        large.groupBy(F.month("order_date").alias("month"))
        .agg(
            F.date_format(F.min("order_date"), "MMMM").alias("month_name"),
            rounded_mean(F.sum("product_base_margin"), F.count("product_base_margin"), 2).alias("avg_margin"),
            rounded_mean(F.sum("profit"), F.count("profit"), 2).alias("avg_profit"),
            rounded_mean(F.sum("sales"), F.count("sales"), 2).alias("avg_sales"),
        )
        .orderBy("month")
    )


def monthly_averages(wh: Warehouse) -> DataFrame:
    """Per year and month, unrounded mean margin, profit and sales of all fact lines."""
    return (
        star(wh, ["product"])
        .groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(
            (F.sum("product_base_margin").cast("double") / F.count("product_base_margin")).alias("avg_margin"),
            (F.sum("profit").cast("double") / F.count("profit")).alias("avg_profit"),
            (F.sum("sales").cast("double") / F.count("sales")).alias("avg_sales"),
        )
        .withColumn("avg_margin", F.when(~F.isnan("avg_margin"), F.col("avg_margin")))
        .orderBy("month_start")
    )


def _ranked(df: DataFrame, measure: str, label: str, rank_name: str) -> DataFrame:
    """Competition rank (1, 1, 3) of ``measure`` descending over a small aggregate.

    The window has no partition key, so it runs in one task; its input is one row per
    label, already aggregated.
    """
    order = Window.orderBy(F.col(measure).desc())
    return df.withColumn(rank_name, F.rank().over(order).cast("int"))


def rank_subcategories(wh: Warehouse, n: int | None = None) -> DataFrame:
    """Subcategories ranked by total sales, ties sharing a rank; with ``n``, rank <= n."""
    totals = stored_totals(wh, "product").groupBy("product_subcategory").agg(F.sum("sales").alias("_total"))
    ranked = _ranked(totals, "_total", "product_subcategory", "sales_rank")
    if n is not None:
        ranked = ranked.filter(F.col("sales_rank") <= n)
    return ranked.orderBy("sales_rank", "product_subcategory").select("product_subcategory", "sales_rank")


def rank_managers(wh: Warehouse) -> DataFrame:
    """Total profit and its rank per manager and sales region."""
    totals = (
        stored_totals(wh, "sales_region")
        .groupBy("manager_name", "org_region")
        .agg(money_sum("profit").alias("total_profit"))
    )
    ranked = _ranked(totals, "total_profit", "manager_name", "profit_rank")
    return ranked.orderBy("profit_rank", "manager_name", "org_region").select(
        "manager_name", "org_region", "total_profit", "profit_rank"
    )


def rank_returned_subcategories(wh: Warehouse, n: int = 5, count: str = "returned") -> DataFrame:
    """The n subcategories with the most returned lines (``count='returned'``) or the
    most lines (``count='lines'``), ranked with gaps after ties."""
    if count == "returned":
        per_member = member_totals(wh, ["product"], {"_f": F.sum("is_returned")})
    else:
        per_member = stored_totals(wh, "product").withColumnRenamed("line_count", "_f")
    totals = per_member.groupBy("product_subcategory").agg(F.sum("_f").alias("_figure"))
    ranked = _ranked(totals, "_figure", "product_subcategory", "return_rank")
    return (
        ranked.orderBy(F.col("_figure").desc(), F.col("product_subcategory").asc_nulls_last())
        .limit(n)
        .select("product_subcategory", "return_rank")
    )


def most_returned_subcategory(wh: Warehouse) -> DataFrame:
    """The subcategory with the most returned lines, with that count."""
    return (
        member_totals(wh, ["product"], {"_r": F.sum("is_returned")})
        .groupBy("product_subcategory")
        .agg(F.sum("_r").cast("bigint").alias("returned_lines"))
        .orderBy(F.col("returned_lines").desc(), F.col("product_subcategory").asc_nulls_last())
        .limit(1)
    )


# --------------------------------------------------------------------- check SQL


def rounded_mean_sql(expr: str, scale: int) -> str:
    """DuckDB: the exact mean of ``expr`` (values with ``scale`` decimals) rounded half
    away from zero to cents, from the integer total in cents."""
    if scale > 2:
        raise ValueError("values may have at most two decimals")
    t = f"CAST(sum({expr}) * 100 AS HUGEINT)"
    n = f"count({expr})"
    return f"CAST(CAST(sign({t}) * ((2 * abs({t}) + {n}) // (2 * {n})) AS DECIMAL(38,0)) / 100 AS DECIMAL(12,2))"


ORDERS_BY_REGION_SQL = WAREHOUSE_SQL + "SELECT " + ", ".join(ORDERS_BY_REGION_COLUMNS) + " FROM star"
ORDERS_WITH_MANAGERS_SQL = WAREHOUSE_SQL + """
SELECT s.order_id, s.order_priority, s.product_subcategory, s.state_or_province, s.region, s.sales, s.profit,
       s.order_date, s.is_returned, m.manager_name
FROM star s LEFT JOIN dim_manager m ON s.manager_id = m.manager_id
"""
CUSTOMER_TOTALS_SQL = WAREHOUSE_SQL + """
SELECT customer_key, customer_name, customer_segment, sum(discount) AS total_discount,
       sum(profit) AS total_profit, sum(sales) AS total_sales
FROM star GROUP BY customer_key, customer_name, customer_segment
ORDER BY total_sales DESC, customer_key, customer_name, customer_segment
"""
TOP_CUSTOMERS_IN_EAST_SQL = WAREHOUSE_SQL + """
SELECT customer_key, customer_name, customer_segment, count(DISTINCT order_id) AS order_count,
       sum(sales) AS total_sales, sum(profit) AS total_profit
FROM star WHERE lower(trim(region)) = 'east'
GROUP BY customer_key, customer_name, customer_segment
ORDER BY total_sales DESC, customer_key, customer_name, customer_segment LIMIT 3
"""
TOP_SUBCATEGORIES_BY_LINES_SQL = WAREHOUSE_SQL + """
SELECT product_subcategory, count(order_id) AS line_count, sum(sales) AS total_sales, sum(profit) AS total_profit
FROM star GROUP BY product_subcategory ORDER BY line_count DESC, product_subcategory LIMIT 3
"""
MONTHLY_LARGE_LINES_SQL = WAREHOUSE_SQL + f"""
SELECT month(order_date) AS month, strftime(min(order_date), '%B') AS month_name,
       {rounded_mean_sql('product_base_margin', 2)} AS avg_margin,
       {rounded_mean_sql('profit', 2)} AS avg_profit,
       {rounded_mean_sql('sales', 2)} AS avg_sales
FROM star
WHERE quantity_ordered_new > 10 AND sales > (SELECT sum(sales) / count(sales) FROM fact)
GROUP BY month(order_date) ORDER BY month
"""
MONTHLY_AVERAGES_SQL = WAREHOUSE_SQL + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       CAST(sum(product_base_margin) AS DOUBLE) / nullif(count(product_base_margin), 0) AS avg_margin,
       CAST(sum(profit) AS DOUBLE) / count(profit) AS avg_profit,
       CAST(sum(sales) AS DOUBLE) / count(sales) AS avg_sales
FROM star GROUP BY 1 ORDER BY 1
"""
RANK_SUBCATEGORIES_BY_SALES_SQL = WAREHOUSE_SQL + """
SELECT product_subcategory, CAST(rank() OVER (ORDER BY total DESC) AS INTEGER) AS sales_rank
FROM (SELECT product_subcategory, sum(sales) AS total FROM star GROUP BY product_subcategory)
ORDER BY sales_rank, product_subcategory
"""
TOP5_SUBCATEGORY_SALES_RANKS_SQL = (
    "SELECT * FROM (" + RANK_SUBCATEGORIES_BY_SALES_SQL + ") WHERE sales_rank <= 5 ORDER BY sales_rank, product_subcategory"
)
RANK_MANAGERS_BY_PROFIT_SQL = WAREHOUSE_SQL + """
SELECT manager_name, org_region, total_profit, CAST(rank() OVER (ORDER BY total_profit DESC) AS INTEGER) AS profit_rank
FROM (SELECT manager_name, org_region, sum(profit) AS total_profit FROM star GROUP BY manager_name, org_region)
ORDER BY profit_rank, manager_name, org_region
"""
RANK_RETURNED_SUBCATEGORIES_SQL = WAREHOUSE_SQL + """
SELECT product_subcategory, CAST(rank() OVER (ORDER BY figure DESC) AS INTEGER) AS return_rank
FROM (SELECT product_subcategory, sum(is_returned) AS figure FROM star GROUP BY product_subcategory)
ORDER BY figure DESC, product_subcategory NULLS LAST LIMIT 5
"""
RANK_SUBCATEGORIES_BY_LINES_SQL = WAREHOUSE_SQL + """
SELECT product_subcategory, CAST(rank() OVER (ORDER BY figure DESC) AS INTEGER) AS return_rank
FROM (SELECT product_subcategory, count(*) AS figure FROM star GROUP BY product_subcategory)
ORDER BY figure DESC, product_subcategory NULLS LAST LIMIT 5
"""
MOST_RETURNED_SUBCATEGORY_SQL = WAREHOUSE_SQL + """
SELECT product_subcategory, CAST(sum(is_returned) AS BIGINT) AS returned_lines
FROM star GROUP BY product_subcategory ORDER BY returned_lines DESC, product_subcategory NULLS LAST LIMIT 1
"""
