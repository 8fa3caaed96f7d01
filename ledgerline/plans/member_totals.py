"""Totals per dimension member, stored beside the fact lines of each delivery.

Most reports add up lines by the label of one member. They read these totals and no fact line:
a new batch adds the totals of its own lines, and readers merge the visible deliveries. The totals
hold nothing that changes after a load, so late returns do not touch them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.store import PARTS, WarehouseStore

TABLE = "member_totals"
MEMBER_KEYS = ["order_priority_id", "product_id", "customer_id", "region_id", "organized_region_id"]
TOTALS = {
    "line_count": "count(*)",
    "order_lines": "count(order_id)",
    "delivery_days": "sum(datediff(ship_date, order_date))",
    "delivery_days_n": "count(datediff(ship_date, order_date))",
    "discount": "sum(discount)",
    "discount_n": "count(discount)",
    "ship_cost": "sum(ship_cost)",
    "ship_cost_n": "count(ship_cost)",
    "profit": "sum(profit)",
    "sales": "sum(sales)",
}


def add_member_totals(store: WarehouseStore, delivery_suffix: str) -> None:
    """Store the totals of the fact lines in deliveries that end with the suffix.

    Tasks reduce their lines to one row per member before the shuffle, however many lines one
    member has.
    """
    lines = store.delivered_lines(delivery_suffix)
    members = F.array(*[F.struct(F.lit(k).alias("member_key"), F.col(k).cast("bigint").alias("member_id")) for k in MEMBER_KEYS])
    used = ["order_id", "ship_date", "order_date", "discount", "ship_cost", "profit", "sales"]
    keys = [*PARTS, "member_key", "member_id"]
    totals = lines.select(*PARTS, *used, F.inline(members)).groupBy(*keys).agg(*[F.expr(t).alias(n) for n, t in TOTALS.items()])
    # Sorted by key, so that a report skips the row groups of other dimensions.
    store.append(totals.hint("rebalance", *PARTS).sortWithinPartitions(*keys), TABLE, partition_by=PARTS)


def merged_totals(store: WarehouseStore, key: str) -> DataFrame:
    """The totals of all visible deliveries: one row per member, its id under the name ``key``."""
    rows = store.visible_parts(TABLE).filter(F.col("member_key") == key)
    merged = [F.sum(name).cast(rows.schema[name].dataType).alias(name) for name in TOTALS]
    return rows.groupBy(F.col("member_id").alias(key)).agg(*merged)
