"""The star: fact lines left-joined to only the dimensions a report needs.

Catalyst does not remove a join that adds no column, so each report names the member
groups it reads and gets exactly those joins. Left joins keep every fact line; a
missing member gives NULL labels.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.member_totals import merged_totals
from ledgerline.plans.warehouse import Warehouse

# Member group -> (dimension table, join key, label columns it adds).
MEMBER_GROUPS = {
    "priority": ("dim_order_priority", "order_priority_id", ["order_priority"]),
    "ship_mode": ("dim_ship_mode", "ship_mode_id", ["ship_mode"]),
    "product": (
        "dim_product",
        "product_id",
        ["product_category", "product_subcategory", "product_container", "product_name", "product_base_margin"],
    ),
    "customer": ("dim_customer", "customer_id", ["customer_key", "customer_name", "customer_segment"]),
    "place": ("dim_region", "region_id", ["country", "region", "state_or_province", "city", "postal_code"]),
    "sales_region": ("dim_organized_region", "organized_region_id", ["org_region", "manager_id", "manager_name"]),
}


def star(wh: Warehouse, groups: Iterable[str], fact: DataFrame | None = None) -> DataFrame:
    """Fact lines with the label columns of the named member groups."""
    out = fact if fact is not None else wh.fact
    for group in groups:
        table, key, labels = MEMBER_GROUPS[group]
        dim = wh.table(table).select(key, *labels)
        out = out.join(dim, key, "left")
    return out


def lines_of(wh: Warehouse, group: str, condition: Column | None, fact: DataFrame | None = None) -> DataFrame:
    """Fact lines whose member of the group meets the condition; all lines without one.

    The members are filtered first, so other lines are dropped before any grouping
    shuffles them.
    """
    lines = fact if fact is not None else wh.fact
    if condition is None:
        return lines
    table, key, _ = MEMBER_GROUPS[group]
    return lines.join(wh.table(table).filter(condition).select(key), key, "left_semi")


def lines(col: str = "order_id"):
    """Lines with a non-NULL order id."""
    return F.count(col)


def orders(col: str = "order_id"):
    """Distinct non-NULL order ids."""
    return F.count_distinct(col)


def money_sum(col: str):
    """Exact decimal total."""
    return F.sum(col).cast("decimal(20,2)")


def stored_totals(wh: Warehouse, group: str) -> DataFrame:
    """The stored totals of a group's members over all fact lines (see ``plans.member_totals``), with
    the members' labels. Reads no fact line."""
    table, key, labels = MEMBER_GROUPS[group]
    return merged_totals(wh.store, key).join(wh.table(table).select(key, *labels), key, "left")


def member_totals(
    wh: Warehouse,
    groups: Iterable[str],
    totals: dict,
    fact: DataFrame | None = None,
    extra_keys: Iterable[str] = (),
) -> DataFrame:
    """Fact lines reduced to one row per combination of member ids, with the label
    columns of those members.

    ``totals`` maps output names to decomposable aggregates (sums, counts, minima).
    Aggregating by the foreign keys first means only one row per member combination
    reaches the joins: a large dimension is joined to its members' totals instead of to
    every fact line, and a member that holds a large share of the lines is reduced on
    each task by partial aggregation. Callers then aggregate the totals by label.
    ``extra_keys`` (such as ``order_id``) are kept in the grouping, for measures that
    count distinct values after the join.
    """
    groups = list(groups)
    lines = fact if fact is not None else wh.fact
    keys = [MEMBER_GROUPS[g][1] for g in groups] + list(extra_keys)
    out = lines.groupBy(*keys).agg(*[c.alias(n) for n, c in totals.items()])
    for group in groups:
        table, key, labels = MEMBER_GROUPS[group]
        out = out.join(wh.table(table).select(key, *labels), key, "left")
    return out
