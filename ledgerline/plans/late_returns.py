"""Returns that arrive after the order lines were loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import stored
from ledgerline.plans.warehouse import Warehouse, returned_orders


def apply_returns(wh: Warehouse, returns: DataFrame) -> DataFrame:
    """Flag the stored fact lines of newly returned orders and list those orders with
    their line count and sales.

    The orders join the warehouse's list of late returns, which every reader of the fact
    consults. No stored line is rewritten, and one write makes all of them visible. The same list
    again finds no line to change.
    """
    due = wh.store.fact().filter(F.col("is_returned") == 0)
    due = due.join(stored(returned_orders(returns), "returned-orders"), "order_id", "left_semi")
    totals = due.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.coalesce("sales", F.lit(0))).cast("decimal(20,2)").alias("returned_sales"),
    )
    changed = stored(totals, "newly-returned")
    if not changed.isEmpty():
        wh.store.append(changed.select("order_id"), "late_returns")
    return changed
