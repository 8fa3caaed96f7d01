"""The three reporting views, stored in the catalog for every session that shares it.

The views read the warehouse folder itself, and take the visible deliveries from its commit
table each time they run. A batch that is loaded later is therefore part of them at once, and
a batch that is delivered again is counted once.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerline.plans.incremental import LOADED_BATCH_LINES_SQL
from ledgerline.plans.questions import ORDERS_BY_REGION_COLUMNS
from ledgerline.plans.warehouse import WAREHOUSE_SQL, Warehouse

VIEWS = ["orders_by_region", "orders_with_managers", "customer_totals"]

_SHOWN = """
  LEFT SEMI JOIN (
    SELECT c.batch_id, c.delivery
    FROM parquet.`{root}/batch_commits` c
    JOIN (
      SELECT batch_id, max(struct(loaded_at, revision)) AS last FROM parquet.`{root}/batch_commits` GROUP BY batch_id
    ) l ON c.batch_id = l.batch_id AND c.loaded_at = l.last.loaded_at AND c.revision = l.last.revision
    WHERE c.facts
  ) shown ON f.batch_id = shown.batch_id AND f.delivery = shown.delivery
"""

_FACT = """
  SELECT f.* EXCEPT (is_returned), CASE WHEN late.order_id IS NULL THEN f.is_returned ELSE 1 END AS is_returned
  FROM parquet.`{root}/fact_sales` f
  LEFT JOIN (SELECT DISTINCT order_id FROM parquet.`{root}/late_returns`) late ON f.order_id = late.order_id
""" + _SHOWN

_ORDERS = """
  SELECT {columns}
  FROM ({fact}) fact
  LEFT JOIN parquet.`{root}/dim_order_priority` USING (order_priority_id)
  LEFT JOIN parquet.`{root}/dim_customer` USING (customer_id)
  LEFT JOIN parquet.`{root}/dim_product` USING (product_id)
  LEFT JOIN parquet.`{root}/dim_region` USING (region_id)
  LEFT JOIN parquet.`{root}/dim_organized_region` USING (organized_region_id)
"""

_MANAGED = """
  SELECT order_id, order_priority, product_subcategory, state_or_province, region, sales, profit, order_date,
         is_returned, manager_name
  FROM ({orders}) orders
  LEFT JOIN parquet.`{root}/dim_manager` USING (manager_id)
"""

_CUSTOMERS = """
  SELECT customer_key, customer_name, customer_segment,
         CAST(sum(d) AS DECIMAL(20,2)) AS total_discount, CAST(sum(p) AS DECIMAL(20,2)) AS total_profit,
         CAST(sum(s) AS DECIMAL(20,2)) AS total_sales
  FROM (
    SELECT member_id AS customer_id, sum(discount) AS d, sum(profit) AS p, sum(sales) AS s
    FROM parquet.`{root}/member_totals` f
""" + _SHOWN + """
    WHERE member_key = 'customer_id' GROUP BY member_id
  ) member
  LEFT JOIN parquet.`{root}/dim_customer` USING (customer_id)
  GROUP BY customer_key, customer_name, customer_segment
"""


def publish_views(spark: SparkSession, wh: Warehouse, database: str) -> None:
    """Store the reporting views in ``database``, replacing earlier ones.

    Sessions of this application can read them at once. Other applications can, if they share
    the catalog (a metastore) and the storage of the warehouse.
    """
    wh.store.open_commits()
    if not wh.store.exists("late_returns"):
        wh.store.write(spark.createDataFrame([], "order_id bigint"), "late_returns")
    root = wh.store.location.rstrip("/")
    fact = _FACT.format(root=root)
    orders = _ORDERS.format(root=root, fact=fact, columns=", ".join(ORDERS_BY_REGION_COLUMNS))
    bodies = [orders, _MANAGED.format(root=root, orders=orders), _CUSTOMERS.format(root=root)]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, body in zip(VIEWS, bodies):
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {body}")


# --------------------------------------------------------------------- check SQL

CUSTOMER_KEY_TOTALS_SQL = f"""
SELECT customer_key, CAST(sum(discount) AS DECIMAL(20,2)) AS total_discount,
       CAST(sum(profit) AS DECIMAL(20,2)) AS total_profit, CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales
FROM (
  SELECT * FROM ({WAREHOUSE_SQL} SELECT customer_key, discount, profit, sales FROM star)
  UNION ALL SELECT customer_key, discount, profit, sales FROM ({LOADED_BATCH_LINES_SQL})
) GROUP BY customer_key
"""
