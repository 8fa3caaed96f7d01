"""Audits of a load: what became of every staged line, and which attributes disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.labels import fold
from ledgerline.functions.parsing import pad_postal_code
from ledgerline.plans.incremental import LENIENT_DATE_SQL, LENIENT_POSTAL_SQL
from ledgerline.plans.star import star
from ledgerline.plans.warehouse import PADDED_POSTAL, WAREHOUSE_SQL, Warehouse, check_lines, default_measures
from ledgerline.schemas import BATCH_RENAMES
from ledgerline.sources.staging import latest_deliveries, read_batch

OUTCOMES = ["staged", "loaded", "rejected", "merged"]


def _merged_lines(passing: DataFrame) -> DataFrame:
    """Per distinct fact line, the repeats of it that add no line of their own."""
    labels = [
        "order_priority", "ship_mode", "customer_name", "customer_segment", "product_category", "product_sub_category",
        "product_container", "product_name", "country", "region", "state_or_province", "city",
    ]
    values = [
        "order_id", "customer_id", "postal_code", "profit", "sales", "ship_date", "unit_price", "order_date",
        "shipping_cost", "discount", "quantity_ordered_new",
    ]
    keys = [fold(c).alias(c) for c in labels]
    groups = default_measures(passing).groupBy(*keys, *values).agg((F.count(F.lit(1)) - 1).alias("_n"))
    return groups.filter(F.col("_n") > 0)


def reconcile_load(wh: Warehouse) -> DataFrame:
    """Staged lines and their sales per region and order month, split into those that
    the full load stored, merged as repeats and rejected.

    Each part is counted from its own source (staging table, fact, rejects, and repeats
    among the lines that pass every check), so a line that a load lost shows up as a
    difference between the staged count and the sum of the other three.
    """
    staged, managers = wh.table("staging_order"), wh.table("staging_user")
    passing = check_lines(staged, managers, wh.calendar).filter(F.col("reason").isNull())
    one = F.lit(1)
    sources = {
        "staged": (staged, "region", one),
        "loaded": (star(wh, ["sales_region"], wh.store.fact().filter("batch_id = 0")), "org_region", one),
        "rejected": (wh.table("rejects"), "region", one),
        "merged": (_merged_lines(passing), "region", F.col("_n")),
    }
    total = None
    for outcome, (lines, region, n) in sources.items():
        sales = F.coalesce(F.col("sales"), F.lit(0)) * n
        part = lines.groupBy(
            fold(region).alias("region"), F.trunc("order_date", "month").alias("month_start")
        ).agg(F.sum(n).alias(f"{outcome}_lines"), F.sum(sales).cast("decimal(20,2)").alias(f"{outcome}_sales"))
        total = part if total is None else total.unionByName(part, allowMissingColumns=True)

    def added(column: str, kind: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)

    return total.groupBy("region", "month_start").agg(
        *[added(f"{o}_lines", "bigint") for o in OUTCOMES], *[added(f"{o}_sales", "decimal(20,2)") for o in OUTCOMES]
    )


ATTRIBUTES = {
    "customer": ["customer_name", "customer_segment"],
    "product": ["product_category", "product_subcategory", "product_container", "product_base_margin"],
    "place": ["country", "region", "city"],
}


def attribute_conflicts(order_lines: DataFrame, batch_lines: DataFrame) -> DataFrame:
    """Every value of a customer, product or place attribute that has two or more values
    under one key, with its line count and latest order date.

    Later batches never correct an existing member, so these are the members to check by
    hand. Differences in case or outer spaces alone are no conflict.
    """
    used = ["customer_key", "product_name", "state_or_province", "postal_code", "order_date"]
    used += [a for names in ATTRIBUTES.values() for a in names]
    staged = order_lines.withColumnsRenamed(BATCH_RENAMES).select(*used)
    lines = staged.unionByName(read_batch(latest_deliveries(batch_lines)).select(*used))
    state = fold("state_or_province")
    keys = {
        "customer": F.col("customer_key").cast("string"),
        "product": fold("product_name"),
        "place": F.when(state != "", F.concat(state, F.lit("|"), pad_postal_code("postal_code"))),
    }
    values = [
        F.struct(
            F.lit(dimension).alias("dimension"),
            keys[dimension].alias("natural_key"),
            F.lit(name).alias("attribute"),
            fold(F.col(name).cast("string")).alias("value"),
        )
        for dimension, names in ATTRIBUTES.items()
        for name in names
    ]
    counted = (
        lines.select("order_date", F.inline(F.array(*values)))
        .filter((F.col("natural_key") != "") & (F.col("value") != ""))
        .groupBy("dimension", "natural_key", "attribute", "value")
        .agg(F.count(F.lit(1)).alias("line_count"), F.max("order_date").alias("last_order_date"))
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("dimension", "natural_key", "attribute"))
    return counted.withColumn("_variants", variants).filter(F.col("_variants") > 1).drop("_variants")


# --------------------------------------------------------------------- check SQL

RECONCILED_LINES_SQL = WAREHOUSE_SQL + """
, parts AS (
  SELECT lower(trim(region)) AS region, date_trunc('month', order_date) AS month_start, 1 AS s, 0 AS l,
         CASE WHEN reason IS NULL THEN 0 ELSE 1 END AS r, coalesce(sales, 0) AS sales
  FROM checked
  UNION ALL
  SELECT lower(o.org_region), date_trunc('month', f.order_date), 0, 1, 0, coalesce(f.sales, 0)
  FROM fact f JOIN dim_organized_region o ON f.organized_region_id = o.organized_region_id
)
SELECT region, CAST(month_start AS DATE) AS month_start, sum(s) AS staged_lines, sum(l) AS loaded_lines,
       sum(r) AS rejected_lines, sum(s - l - r) AS merged_lines,
       CAST(sum(s * sales) AS DECIMAL(20,2)) AS staged_sales, CAST(sum(l * sales) AS DECIMAL(20,2)) AS loaded_sales,
       CAST(sum(r * sales) AS DECIMAL(20,2)) AS rejected_sales,
       CAST(sum((s - l - r) * sales) AS DECIMAL(20,2)) AS merged_sales
FROM parts GROUP BY 1, 2
"""
_FOLDED_LINES_SQL = f"""
WITH latest AS (
  SELECT b.* FROM batch_lines b
  JOIN (SELECT batch_id, max(loaded_at) AS m FROM batch_lines GROUP BY batch_id) l
    ON b.batch_id = l.batch_id AND b.loaded_at = l.m
),
lines AS (
  SELECT customer_id AS customer_key, customer_name, customer_segment, product_name, product_category,
         product_sub_category, product_container, product_base_margin, country, region, city, state_or_province,
         postal_code, order_date
  FROM order_lines
  UNION ALL
  SELECT CAST(trim(customer_id) AS BIGINT), customer_name, customer_segment, product_name, product_category,
         product_sub_category, product_container,
         CAST(round(CAST(trim(product_base_margin) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)), country, region, city,
         state_or_province, {LENIENT_POSTAL_SQL}, {LENIENT_DATE_SQL.format(c='order_date')}
  FROM latest
),
"""
_PLACE_KEY_SQL = (
    "CASE WHEN trim(state_or_province) <> '' THEN lower(trim(state_or_province)) || '|' || "
    + PADDED_POSTAL.format(c="postal_code")
    + " END"
)
_ATTRIBUTE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{dimension}' AS dimension, {key} AS natural_key, '{shown}' AS attribute, "
    f"lower(trim(CAST({column} AS VARCHAR))) AS value, order_date FROM lines"
    for dimension, key, columns in [
        ("customer", "CAST(customer_key AS VARCHAR)", {"customer_name": "customer_name", "customer_segment": "customer_segment"}),
        (
            "product",
            "lower(trim(product_name))",
            {
                "product_category": "product_category",
                "product_subcategory": "product_sub_category",
                "product_container": "product_container",
                "product_base_margin": "product_base_margin",
            },
        ),
        ("place", _PLACE_KEY_SQL, {"country": "country", "region": "region", "city": "city"}),
    ]
    for shown, column in columns.items()
)
CONFLICTING_ATTRIBUTES_SQL = _FOLDED_LINES_SQL + f"""
counted AS (
  SELECT dimension, natural_key, attribute, value, count(*) AS line_count, max(order_date) AS last_order_date
  FROM ({_ATTRIBUTE_ROWS_SQL}) WHERE natural_key <> '' AND value <> '' GROUP BY ALL
)
SELECT * FROM counted
QUALIFY count(*) OVER (PARTITION BY dimension, natural_key, attribute) > 1
"""
