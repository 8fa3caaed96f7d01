"""The dashboard refresh: stored figures match check SQL, and a wrong row of the table is refused."""

from __future__ import annotations

import os

import pytest

from compare import compare, duck_connection
from ledgerline import jobs
from ledgerline.plans import dashboard, page_refresh

SCHEMA = "figure_id bigint, page int, query string, " + ", ".join(
    f"{name} {'date' if name.endswith('date') else 'string'}" for name in page_refresh.FILTERS
)


def figures(spark, *rows):
    """A made-up table of figures, each row given as its query and filters."""
    filled = [(i + 1, 1, query, *[filters.get(n) for n in page_refresh.FILTERS]) for i, (query, filters) in enumerate(rows)]
    return spark.createDataFrame(filled, SCHEMA)


def test_every_listed_figure_is_stored(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    listed = spark.read.parquet(f"{folder}/page_figures.parquet")
    found = jobs.dashboard_refresh(spark, folder).collect()
    assert sorted(r["figure_id"] for r in found) == sorted(r["figure_id"] for r in listed.select("figure_id").collect())
    assert all(spark.read.parquet(r["stored_in"]).count() == r["row_count"] for r in found)


def test_filters_of_the_table_apply(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    wanted = dashboard.PAGE_FILTERS
    table = figures(
        spark,
        ("overview", {"category_text": wanted["category"].upper()}),
        ("overview", {"category_text": wanted["category"].lower()}),
        ("sales_totals", {"state_text": wanted["state"]}),
        ("sales_totals", {"priority_text": "c", "category_text": "f"}),
    )
    rows = page_refresh.refresh(jobs.base_warehouse(spark, folder), table, os.path.join(scratch, "pages")).collect()
    assert rows[0]["stored_in"] == rows[1]["stored_in"]
    two = dashboard._totals_sql("contains(lower(order_priority), 'c') AND contains(lower(product_category), 'f')")
    connection = duck_connection(folder)
    for row, sql in zip(rows[1:], [dashboard.OVERVIEW_FURNITURE_SQL, dashboard.SALES_TOTALS_OF_STATE_SQL, two]):
        ok, message = compare(spark.read.parquet(row["stored_in"]), connection, sql)
        assert ok, message


@pytest.mark.parametrize("query, filters", [("no_such_query", {}), ("profit_totals", {"state_text": "x"})])
def test_wrong_rows_are_refused(spark, data_dir, scratch, query, filters):
    wh = jobs.base_warehouse(spark, os.path.join(data_dir, "sf0.001"))
    with pytest.raises(ValueError, match="figure 1"):
        page_refresh.refresh(wh, figures(spark, (query, filters)), os.path.join(scratch, "pages"))
