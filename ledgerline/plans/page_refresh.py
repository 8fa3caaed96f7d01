"""Refresh of the dashboard pages from a table of figures.

Each row of the table names a dashboard query and its saved filters; a NULL filter sets no
condition. Adding a figure to a page is therefore a new row, not new code. Figures that differ
only in the case of their filter texts are computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerline.plans import dashboard
from ledgerline.plans.warehouse import Warehouse
from ledgerline.session import run_concurrently

FILTERS = [
    "state_text",
    "city_text",
    "category_text",
    "priority_text",
    "manager_text",
    "customer_text",
    "postal_code",
    "start_date",
    "end_date",
]
_PERIOD = {"start_date": "start", "end_date": "end"}

# Per query: its function and the argument that takes each filter. Other filters are errors.
FIGURE_QUERIES = {
    "overview": (dashboard.overview, {"category_text": "category"}),
    "overview_by_subcategory": (dashboard.overview_by_subcategory, {"category_text": "category"}),
    "sales_by_region": (dashboard.sales_by_region, {"state_text": "state"}),
    "sales_totals": (
        dashboard.sales_totals,
        {"state_text": "state_or_province", "category_text": "product_category", "priority_text": "order_priority"},
    ),
    "lines_by_city": (
        dashboard.lines_by_city,
        {"category_text": "category", "city_text": "city_prefix", "state_text": "state"},
    ),
    "delivery_listing": (dashboard.delivery_listing, {"state_text": "state"}),
    "ship_cost_range": (
        dashboard.ship_cost_range,
        {"manager_text": "manager", "priority_text": "priority", **_PERIOD},
    ),
    "profit_totals": (dashboard.profit_totals, {}),
    "profit_by_subcategory": (
        dashboard.profit_by_subcategory,
        {"category_text": "category", "state_text": "state", **_PERIOD},
    ),
    "profit_subtotal_sum": (dashboard.profit_subtotal_sum, {"category_text": "category", **_PERIOD}),
    "fact_listing": (dashboard.fact_listing, {}),
    "customer_purchases": (dashboard.customer_purchases, {"customer_text": "name", "postal_code": "postal_code"}),
    "orders_to_date": (dashboard.orders_to_date, _PERIOD),
    "daily_sales": (dashboard.daily_sales, _PERIOD),
    "average_order_value": (dashboard.average_order_value, _PERIOD),
    "lines_by_category": (dashboard.lines_by_category, _PERIOD),
}


def figure(wh: Warehouse, row: Row) -> DataFrame:
    """The figure that a row of the table describes. Raises ValueError for an unknown query and for
    a filter that the query does not have."""
    if row["query"] not in FIGURE_QUERIES:
        raise ValueError(f"figure {row['figure_id']}: there is no dashboard query {row['query']}")
    query, arguments = FIGURE_QUERIES[row["query"]]
    stray = [name for name in FILTERS if row[name] is not None and name not in arguments]
    if stray:
        raise ValueError(f"figure {row['figure_id']}: {row['query']} has no filter {', '.join(stray)}")
    given = {argument: row[name] for name, argument in arguments.items()}
    if query is dashboard.fact_listing:
        return query(wh, "order_date")
    if query is dashboard.average_order_value:
        if row["start_date"] is None or row["start_date"] != row["end_date"]:
            raise ValueError(f"figure {row['figure_id']}: average_order_value needs one day")
        return query(wh, row["start_date"])
    if query is dashboard.sales_totals:
        return query(wh, {field: text for field, text in given.items() if text is not None})
    return query(wh, **given)


def refresh(wh: Warehouse, figures: DataFrame, out: str) -> DataFrame:
    """Compute every figure of the table and store each under the new folder ``out``.

    Returns one row per row of the table: figure_id, page, query, the folder of the stored figure,
    and its row count. The table describes dashboard pages and is small by nature, so the driver
    reads it to plan the jobs; all rows are checked before any job starts.
    """
    rows = figures.select("figure_id", "page", "query", *FILTERS).orderBy("figure_id").collect()
    frames, places = {}, []
    for row in rows:
        same = (row["query"], *[v.lower() if isinstance(v, str) else v for v in (row[name] for name in FILTERS)])
        if same not in frames:
            frames[same] = (f"{out}/figure_{row['figure_id']}", figure(wh, row))
        places.append((row["figure_id"], row["page"], row["query"], frames[same][0]))
    run_concurrently(
        {path: (lambda df=df, path=path: df.write.mode("errorifexists").parquet(path)) for path, df in frames.values()}
    )
    counted = run_concurrently({path: wh.spark.read.schema(df.schema).parquet(path).count for path, df in frames.values()})
    return wh.spark.createDataFrame(
        [(*place, counted[place[-1]]) for place in places],
        "figure_id bigint, page int, query string, stored_in string, row_count bigint",
    )
