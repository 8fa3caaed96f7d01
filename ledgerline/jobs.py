"""One entry point per query: each takes ``(spark, input_folder)`` and returns a DataFrame.

``input_folder`` holds the Parquet inputs (``order_lines``, ``order_returns``,
``region_managers``, ``batch_lines``). Reports over the warehouse share one full load
per session and input folder: it is written once under the session's checkpoint folder
and read back by every report, so no report pays for the dimension and fact build.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.labels import display, fold
from ledgerline.functions.parsing import pad_postal_code as pad_postal_text
from ledgerline.operators import cleaning
from ledgerline.operators.joins import stored
from ledgerline.operators.keys import surrogate_keys as number_rows
from ledgerline.plans import (
    analysis,
    audits,
    behaviour,
    daily_figures,
    dashboard,
    incremental,
    page_refresh,
    questions,
    sales_cube as cube,
    sales_files,
    stored_views,
)
from ledgerline.sources import staging
from ledgerline.streaming.increments import run_increment_stream, start_sales_file_stream
from ledgerline.plans import warehouse as wh_plan
from ledgerline.sources.sinks import export_rejects as write_rejects
from ledgerline.sources.sinks import export_report as write_report
from ledgerline.sources.sinks import read_report
from ledgerline.sources.store import WarehouseStore
from ledgerline.sources.store import load_warehouse as open_warehouse
from ledgerline.session import apply_recommended_conf, fresh_folder, run_concurrently
from ledgerline.sources.tables import LOAD_TABLES, input_state, read_inputs, read_table

_LOCK = threading.Lock()
_WAREHOUSES: dict[tuple, wh_plan.Warehouse] = {}


def _key(spark: SparkSession, folder: str, tables: Sequence[str]) -> tuple:
    """Changed input files give a new key, so reports never answer from an old load."""
    return (spark.sparkContext.applicationId, input_state(spark, folder, tables))


def base_warehouse(spark: SparkSession, folder: str) -> wh_plan.Warehouse:
    """The full load of ``folder`` for this session, built on first use."""
    key = _key(spark, folder, LOAD_TABLES)
    with _LOCK:
        if key not in _WAREHOUSES:
            apply_recommended_conf(spark)
            inputs = read_inputs(spark, folder)
            location = fresh_folder(spark, "warehouse")
            _WAREHOUSES[key] = wh_plan.full_warehouse_load(
                spark,
                inputs["order_lines"],
                inputs["order_returns"],
                inputs["region_managers"],
                location,
            )
        return _WAREHOUSES[key]


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return wh_plan.conform(read_table(spark, folder, "order_lines"), wh_plan.ORDER_LINE_SCHEMA)


# --------------------------------------------------------------------- warehouse tables


def dim_order_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Members of the order priority dimension."""
    return base_warehouse(spark, folder).table("dim_order_priority")


def dim_ship_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Members of the ship mode dimension."""
    return base_warehouse(spark, folder).table("dim_ship_mode")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Members of the product dimension (one per description and margin)."""
    return base_warehouse(spark, folder).table("dim_product")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Members of the customer dimension (one per key, name and segment)."""
    return base_warehouse(spark, folder).table("dim_customer")


def dim_region(spark: SparkSession, folder: str) -> DataFrame:
    """Members of the postal place dimension."""
    return base_warehouse(spark, folder).table("dim_region")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse calendar: one row per day of the load's date range."""
    return base_warehouse(spark, folder).table("dim_date")


def dim_manager(spark: SparkSession, folder: str) -> DataFrame:
    """Members of the manager dimension."""
    return base_warehouse(spark, folder).table("dim_manager")


def dim_organized_region(spark: SparkSession, folder: str) -> DataFrame:
    """Sales territories with their managers, built from the managers file alone. A region with
    two managers shows here, while a full load refuses it."""
    managers = wh_plan.conform(read_table(spark, folder, "region_managers"), wh_plan.MANAGER_SCHEMA)
    store = WarehouseStore(spark, fresh_folder(spark, "territories"))
    store.write(wh_plan.dim_manager(managers), "dim_manager")
    store.write(wh_plan.dim_organized_region(managers, store.read("dim_manager")), "dim_organized_region")
    return store.read("dim_organized_region")


def build_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The order-line fact of the full load."""
    return base_warehouse(spark, folder).fact


def reject_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines the full load cannot key, with the first failing check."""
    return base_warehouse(spark, folder).table("rejects").select(
        "row_id", "order_id", "order_date", "region", "reason"
    )


def check_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Key violations of the written warehouse (all zero after a successful load)."""
    return wh_plan.check_integrity(base_warehouse(spark, folder).store)


# ---------------------------------------------------------------- views and questions


def orders_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting view of every fact line with its member labels."""
    return questions.orders_by_region(base_warehouse(spark, folder))


def orders_with_managers(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting view with each line's sales manager."""
    return questions.orders_with_managers(base_warehouse(spark, folder))


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Discount, profit and sales totals per customer member."""
    return questions.customer_totals(base_warehouse(spark, folder))


def top_customers_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """Top three customer members by sales in the East."""
    return questions.top_customers_in_region(base_warehouse(spark, folder), "East", 3)


def top_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    """Three subcategories with the most lines."""
    return questions.top_subcategories(base_warehouse(spark, folder), 3)


def monthly_large_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly means of large, above-average lines."""
    return questions.monthly_large_lines(base_warehouse(spark, folder), 10)


def monthly_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded monthly means of all lines."""
    return questions.monthly_averages(base_warehouse(spark, folder))


def rank_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    """All subcategories ranked by sales."""
    return questions.rank_subcategories(base_warehouse(spark, folder))


def rank_subcategories_top5(spark: SparkSession, folder: str) -> DataFrame:
    """Subcategories with sales rank at most 5."""
    return questions.rank_subcategories(base_warehouse(spark, folder), 5)


def rank_managers(spark: SparkSession, folder: str) -> DataFrame:
    """Profit rank per manager and sales region."""
    return questions.rank_managers(base_warehouse(spark, folder))


def rank_returned_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    """Five subcategories with the most returned lines."""
    return questions.rank_returned_subcategories(base_warehouse(spark, folder), 5, "returned")


def rank_subcategories_by_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Five subcategories with the most lines, ranked (counting every line)."""
    return questions.rank_returned_subcategories(base_warehouse(spark, folder), 5, "lines")


def most_returned_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    """The subcategory with the most returned lines."""
    return questions.most_returned_subcategory(base_warehouse(spark, folder))


def full_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse into a new folder and report every table's row count."""
    apply_recommended_conf(spark)
    inputs = read_inputs(spark, folder)
    wh = wh_plan.full_warehouse_load(
        spark,
        inputs["order_lines"],
        inputs["order_returns"],
        inputs["region_managers"],
        fresh_folder(spark, "warehouse"),
    )
    return wh_plan.table_counts(wh)


# -------------------------------------------------------------------------- dashboard

DASHBOARD = dashboard.PAGE_FILTERS


def overview(spark: SparkSession, folder: str) -> DataFrame:
    """Headline orders, customers, sales and profit."""
    return dashboard.overview(base_warehouse(spark, folder))


def overview_furniture(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures for the Furniture category."""
    return dashboard.overview(base_warehouse(spark, folder), DASHBOARD["category"])


def overview_by_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures per subcategory of Technology."""
    return dashboard.overview_by_subcategory(base_warehouse(spark, folder), DASHBOARD["subcategory_category"])


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and profit per region for one state filter."""
    return dashboard.sales_by_region(base_warehouse(spark, folder), DASHBOARD["state"])


def sales_by_region_other_state(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and profit per region for a second state filter."""
    return dashboard.sales_by_region(base_warehouse(spark, folder), DASHBOARD["other_state"])


def sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales and profit."""
    return dashboard.sales_totals(base_warehouse(spark, folder))


def sales_totals_state(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales and profit of one state filter."""
    return dashboard.sales_totals(base_warehouse(spark, folder), {"state_or_province": DASHBOARD["state"]})


def sales_totals_other_state(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales and profit of a second state filter."""
    return dashboard.sales_totals(base_warehouse(spark, folder), {"state_or_province": DASHBOARD["other_state"]})


def sales_totals_category(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales and profit of Furniture."""
    return dashboard.sales_totals(base_warehouse(spark, folder), {"product_category": DASHBOARD["category"]})


def sales_totals_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales and profit of Critical orders."""
    return dashboard.sales_totals(base_warehouse(spark, folder), {"order_priority": DASHBOARD["priority"]})


def lines_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts per city, category, subcategory and priority for Furniture in cities
    starting with the prefix."""
    return dashboard.lines_by_city(base_warehouse(spark, folder), DASHBOARD["category"], DASHBOARD["city_prefix"])


def lines_by_city_office_supplies(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts per city for Office Supplies in one state and city."""
    return dashboard.lines_by_city(
        base_warehouse(spark, folder), "Office Supplies", "", state=DASHBOARD["other_state"], city="Lodunville"
    )


def delivery_listing(spark: SparkSession, folder: str) -> DataFrame:
    """State, manager and order date of every line of one state filter."""
    return dashboard.delivery_listing(base_warehouse(spark, folder), DASHBOARD["other_state"])


def ship_cost_range(spark: SparkSession, folder: str) -> DataFrame:
    """Ship cost range per state, day and priority for one manager, January and Low."""
    return dashboard.ship_cost_range(
        base_warehouse(spark, folder),
        DASHBOARD["manager"],
        DASHBOARD["year_start"],
        DASHBOARD["january_end"],
        DASHBOARD["low_priority"],
    )


def profit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and profit over the whole fact."""
    return dashboard.profit_totals(base_warehouse(spark, folder))


def profit_by_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and profit per subcategory."""
    return dashboard.profit_by_subcategory(base_warehouse(spark, folder))


def profit_by_subcategory_window(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and profit per subcategory of Office Supplies from 30 April to 1 June."""
    return dashboard.profit_by_subcategory(
        base_warehouse(spark, folder), DASHBOARD["window_start"], DASHBOARD["window_end"], "Office Supplies"
    )


def profit_by_subcategory_state(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and profit per subcategory of one state filter."""
    return dashboard.profit_by_subcategory(base_warehouse(spark, folder), state=DASHBOARD["state"])


def profit_subtotal_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per-subcategory orders and profit of Furniture in April, added up."""
    return dashboard.profit_subtotal_sum(
        base_warehouse(spark, folder), DASHBOARD["month_start"], DASHBOARD["month_end"], DASHBOARD["category"]
    )


def customer_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per product and dates for customers whose name holds the text."""
    return dashboard.customer_purchases(base_warehouse(spark, folder), name=DASHBOARD["customer_text"])


def customer_purchases_postal(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per product and dates for one padded postal code."""
    return dashboard.customer_purchases(base_warehouse(spark, folder), postal_code=DASHBOARD["postal_code"])


def orders_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders from 1 January to 1 March."""
    return dashboard.orders_to_date(base_warehouse(spark, folder), DASHBOARD["year_start"], DASHBOARD["cutoff"])


def orders_to_date_january(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders in January."""
    return dashboard.orders_to_date(base_warehouse(spark, folder), DASHBOARD["year_start"], DASHBOARD["january_end"])


def fact_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The order date of every fact line."""
    return dashboard.fact_listing(base_warehouse(spark, folder), "order_date")


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per day from 1 January to 1 February."""
    return dashboard.daily_sales(base_warehouse(spark, folder), start=DASHBOARD["year_start"], end="2015-02-01")


def daily_sales_days(spark: SparkSession, folder: str) -> DataFrame:
    """Sales on two listed days."""
    return dashboard.daily_sales(base_warehouse(spark, folder), days=DASHBOARD["days"])


def daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders so far and the change in sales and profit, for each day of 2015."""
    return dashboard.daily_changes(base_warehouse(spark, folder), DASHBOARD["year_start"], "2015-12-31")


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per order on 7 June."""
    return dashboard.average_order_value(base_warehouse(spark, folder), DASHBOARD["day"])


def average_order_value_other_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per order on 5 May."""
    return dashboard.average_order_value(base_warehouse(spark, folder), DASHBOARD["other_day"])


def lines_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per category in May."""
    return dashboard.lines_by_category(base_warehouse(spark, folder), DASHBOARD["may_start"], DASHBOARD["may_end"])


def customer_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per customer member with one exact name."""
    return dashboard.customer_lookup(base_warehouse(spark, folder), DASHBOARD["customer_name"])


def dimension_check(spark: SparkSession, folder: str) -> DataFrame:
    """Means and totals per order priority."""
    return dashboard.dimension_check(base_warehouse(spark, folder), "order_priority")


def dimension_check_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Means and totals per customer segment."""
    return dashboard.dimension_check(base_warehouse(spark, folder), "customer_segment")


def dimension_check_category(spark: SparkSession, folder: str) -> DataFrame:
    """Means and totals per category."""
    return dashboard.dimension_check(base_warehouse(spark, folder), "product_category")


def dimension_check_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    """Means and totals per subcategory."""
    return dashboard.dimension_check(base_warehouse(spark, folder), "product_subcategory")


def dimension_check_state(spark: SparkSession, folder: str) -> DataFrame:
    """Means and totals per state."""
    return dashboard.dimension_check(base_warehouse(spark, folder), "state_or_province")


def orders_by_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders per subcategory."""
    return dashboard.orders_by_subcategory(base_warehouse(spark, folder))


def largest_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 largest line sales of Technology."""
    return dashboard.largest_sales(base_warehouse(spark, folder), DASHBOARD["largest_category"], 100)


def order_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct orders per subcategory."""
    return dashboard.order_counts_approx(base_warehouse(spark, folder))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute every figure that the table ``page_figures`` lists, with its saved filters, and
    list the figures with where they are stored and their row counts."""
    figures = read_table(spark, folder, "page_figures")
    return page_refresh.refresh(base_warehouse(spark, folder), figures, fresh_folder(spark, "dashboard"))


# --------------------------------------------------------------------------- analysis


def _exported(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    """Save a report as a comma-separated file and return what the file holds, with its types."""
    path = fresh_folder(spark, f"report-{name}")
    write_report(report, path)
    return read_report(spark, path).select(*[F.col(f.name).cast(f.dataType) for f in report.schema])


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Correlations among the six measures."""
    return analysis.correlation_matrix(base_warehouse(spark, folder))


def top_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """The three most positive pairs."""
    return _exported(spark, analysis.top_correlations(base_warehouse(spark, folder)), "top_correlations")


def top_correlations_mirrored(spark: SparkSession, folder: str) -> DataFrame:
    """The three most positive pairs, each pair kept in both orders."""
    return analysis.top_correlations(base_warehouse(spark, folder), mirrored=True)


def bottom_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """The three most negative pairs."""
    return _exported(spark, analysis.bottom_correlations(base_warehouse(spark, folder)), "bottom_correlations")


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customer names with the most sales."""
    return _exported(spark, analysis.top_customers(base_warehouse(spark, folder)), "top_customers")


def summary_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Saved summary per order priority."""
    return _exported(spark, analysis.summarize(base_warehouse(spark, folder), "order_priority"), "priority")


def summary_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Saved summary per customer segment."""
    return _exported(spark, analysis.summarize(base_warehouse(spark, folder), "customer_segment"), "segment")


def summary_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Saved summary per category."""
    return _exported(spark, analysis.summarize(base_warehouse(spark, folder), "product_category"), "category")


def summary_by_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    """Saved summary per subcategory."""
    return _exported(spark, analysis.summarize(base_warehouse(spark, folder), "product_subcategory"), "subcategory")


def summary_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Saved summary per state."""
    return _exported(spark, analysis.summarize(base_warehouse(spark, folder), "state_or_province"), "state")


def sales_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot figures of line sales per category."""
    return analysis.sales_distribution(base_warehouse(spark, folder))


def sales_distribution_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate sales quartiles per category."""
    return analysis.sales_distribution_approx(base_warehouse(spark, folder))


def lines_by_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per subcategory."""
    return analysis.lines_by_subcategory(base_warehouse(spark, folder))


def monthly_order_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per year and month."""
    return analysis.monthly_order_trend(base_warehouse(spark, folder))


def monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and returned lines per month number."""
    return analysis.monthly_returns(base_warehouse(spark, folder))


def cumulative_state_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly state sales with running totals."""
    return analysis.cumulative_state_sales(base_warehouse(spark, folder))


def state_sales_race(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten states by sales so far, per month."""
    return analysis.state_sales_race(base_warehouse(spark, folder))


def anova(spark: SparkSession, folder: str) -> DataFrame:
    """ANOVA of line sales across regions."""
    return analysis.anova(base_warehouse(spark, folder))


def pairwise_ttest(spark: SparkSession, folder: str) -> DataFrame:
    """t-tests of line sales between every pair of regions."""
    return analysis.pairwise_ttest(base_warehouse(spark, folder))


def analysis_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole analysis and export the eight saved reports."""
    return analysis.analysis_reports(base_warehouse(spark, folder), fresh_folder(spark, "analysis"))


def export_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export the per-state summary as a comma-separated file and read it back."""
    path = fresh_folder(spark, "report")
    write_report(analysis.summarize(base_warehouse(spark, folder), "state_or_province"), path)
    return read_report(spark, path)


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse, register it with some views, then list and count its base tables."""
    apply_recommended_conf(spark)
    inputs = read_inputs(spark, folder)
    database = "ledgerline_" + fresh_folder(spark, "db").rsplit("-", 1)[-1]
    wh = wh_plan.full_warehouse_load(
        spark,
        inputs["order_lines"],
        inputs["order_returns"],
        inputs["region_managers"],
        fresh_folder(spark, "warehouse"),
        database=database,
    )
    questions.orders_by_region(wh)
    questions.orders_with_managers(wh)
    tables = open_warehouse(spark, database)
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in sorted(tables.items())
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# ------------------------------------------------------------------ incremental load

_INCREMENTED: dict[tuple, wh_plan.Warehouse] = {}


def _new_base(spark: SparkSession, folder: str) -> wh_plan.Warehouse:
    apply_recommended_conf(spark)
    inputs = read_inputs(spark, folder)
    return wh_plan.full_warehouse_load(
        spark,
        inputs["order_lines"],
        inputs["order_returns"],
        inputs["region_managers"],
        fresh_folder(spark, "warehouse"),
    )


def incremented_warehouse(spark: SparkSession, folder: str) -> wh_plan.Warehouse:
    """A full load of ``folder`` with every later batch applied, built once per session."""
    key = _key(spark, folder, [*LOAD_TABLES, "batch_lines"])
    with _LOCK:
        if key not in _INCREMENTED:
            wh = _new_base(spark, folder)
            incremental.load_increment(wh, read_table(spark, folder, "batch_lines"), read_table(spark, folder, "order_returns"))
            _INCREMENTED[key] = wh
        return _INCREMENTED[key]


def _batch_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "batch_lines")


READ_BATCH_COLUMNS = [
    "batch_id",
    "loaded_at",
    "row_id",
    "order_id",
    "customer_key",
    "postal_code",
    "order_date",
    "ship_date",
    "quantity_ordered_new",
    "discount",
    "unit_price",
    "ship_cost",
    "product_base_margin",
    "profit",
    "sales",
    "product_name",
    "product_subcategory",
]


def read_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every later sales line, typed and cleaned."""
    return staging.read_batch(_batch_lines(spark, folder)).select(*READ_BATCH_COLUMNS)


def clean_order_id(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids of every later sales line, parsed."""
    lines = _batch_lines(spark, folder)
    return lines.select("batch_id", "loaded_at", "row_id", staging.clean_order_id("order_id").alias("order_id"))


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Postal codes and dates of every later sales line, read leniently."""
    return staging.coerce_types(_batch_lines(spark, folder)).select(
        "batch_id", "loaded_at", "row_id", "postal_code", "order_date", "ship_date"
    )


def batch_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dates the later sales lines mention."""
    return incremental.batch_dates(_batch_lines(spark, folder))


def batch_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate customer and product members of all batches, first line per key."""
    lines = incremental.prepare(staging.latest_deliveries(_batch_lines(spark, folder)))
    customers = incremental._first_line(
        lines.where(F.col("customer_key").isNotNull()),
        ["customer_key"],
        {"label_1": F.col("customer_name"), "label_2": F.col("customer_segment")},
    ).select(
        F.lit("customer").alias("dimension"),
        F.col("customer_key").cast("string").alias("natural_key"),
        "label_1",
        "label_2",
        F.lit(None).cast("string").alias("label_3"),
        F.lit(None).cast("decimal(10,2)").alias("margin"),
    )
    products = incremental._first_line(
        lines.where(F.col("product_name").isNotNull()),
        ["_k_product"],
        {
            "natural_key": F.trim("product_name"),
            "label_1": F.col("product_category"),
            "label_2": F.col("product_subcategory"),
            "label_3": F.col("product_container"),
            "margin": F.col("product_base_margin"),
        },
    ).select(F.lit("product").alias("dimension"), "natural_key", "label_1", "label_2", "label_3", "margin")
    return customers.unionByName(products)


def _own_dimensions(spark: SparkSession, folder: str, names: Sequence[str]) -> wh_plan.Warehouse:
    """A warehouse of its own with copies of some dimensions of the full load, to add rows to."""
    base, store = base_warehouse(spark, folder), WarehouseStore(spark, fresh_folder(spark, "warehouse"))
    for name in names:
        store.write(base.table(name), name)
    return wh_plan.Warehouse(store, base.calendar)


def new_members(spark: SparkSession, folder: str) -> DataFrame:
    """Add the batch customers that the full load does not hold to its customers, and list them with
    their first line's name and segment as written."""
    wh = _own_dimensions(spark, folder, ["dim_customer"])
    held = wh.table("dim_customer").agg(F.max("customer_id")).first()[0] or 0
    lines = incremental.prepare(staging.latest_deliveries(_batch_lines(spark, folder)))
    candidates = incremental._first_line(
        lines.where(F.col("customer_key").isNotNull()),
        ["_k_customer"],
        {"customer_name": F.col("customer_name"), "customer_segment": F.col("customer_segment")},
    )
    wh.store.append(incremental.new_members(wh, incremental.member_candidates(lines)["customer"], "customer"), "dim_customer")
    added = wh.table("dim_customer").filter(F.col("customer_id") > held).select(F.col("customer_key").alias("_k_customer"))
    return candidates.join(added, "_k_customer", "left_semi").withColumnRenamed("_k_customer", "customer_key")


def new_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Add the batch dates that the full load's calendar lacks to it, and list them."""
    wh = _own_dimensions(spark, folder, ["dim_date"])
    wh.store.append(incremental.new_dates(wh, _batch_lines(spark, folder)), "dim_date")
    return wh.table("dim_date").join(base_warehouse(spark, folder).table("dim_date"), "date", "left_anti")


def _resolved(spark: SparkSession, folder: str) -> DataFrame:
    wh = incremented_warehouse(spark, folder)
    lines = incremental.prepare(staging.latest_deliveries(_batch_lines(spark, folder)))
    return incremental.routed(incremental.resolve(wh, lines))


def resolve_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each batch line's six keys resolve after the batches are loaded."""
    return _resolved(spark, folder).select(
        "batch_id", "row_id", *[f"{n}_found" for n in incremental.KEY_NAMES]
    )


def unmapped_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Batch lines per key whose key could not be resolved."""
    return incremental.unmapped_counts(_resolved(spark, folder))


def split_unmapped(spark: SparkSession, folder: str) -> DataFrame:
    """The route of each batch line: fact or reject."""
    return _resolved(spark, folder).select("batch_id", "row_id", "route")


def incremental_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every later batch into a new warehouse and list the loaded lines."""
    wh = incremented_warehouse(spark, folder)
    return incremental.loaded_lines(wh, _batch_lines(spark, folder))


def stream_loaded_lines(spark: SparkSession, folder: str, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream the sales files that arrive under ``landing`` into a new full load of
    ``folder`` and list the loaded lines."""
    wh = _new_base(spark, folder)
    run_increment_stream(
        spark,
        wh,
        landing,
        read_table(spark, folder, "order_returns"),
        fresh_folder(spark, "stream-checkpoint"),
        files_per_trigger,
    )
    return incremental.loaded_lines(wh, _batch_lines(spark, folder))


def streamed_daily_sales(spark: SparkSession, folder: str, landing: str, files_per_trigger: int = 1000) -> DataFrame:
    """Stream the delimited sales files under ``landing`` into a new full load of ``folder`` and
    return the daily figures that the stream keeps."""
    wh = _new_base(spark, folder)
    daily_figures.refresh_daily_figures(wh)
    returns = read_table(spark, folder, "order_returns")
    checkpoint = fresh_folder(spark, "stream-checkpoint")
    query = start_sales_file_stream(spark, wh, landing, returns, checkpoint, files_per_trigger=files_per_trigger)
    query.awaitTermination()
    return daily_figures.daily_figures(wh)


def load_repaired_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Fill in missing postal codes of rejected batch lines, load what then has all its keys, and
    list where each of the lines is now."""
    wh = _new_base(spark, folder)
    returns = read_table(spark, folder, "order_returns")
    incremental.load_increment(wh, _batch_lines(spark, folder), returns)
    rejects = stored(sales_files.unmapped_lines(wh), "unmapped-lines")
    incremental.load_repaired_lines(wh, sales_files.repair_postal_codes(wh, rejects), returns)
    return sales_files.repair_outcome(wh, rejects)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in the same order, over the full load and all batches."""
    return behaviour.bought_together(incremented_warehouse(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who return in the months after their first order, over all lines."""
    return behaviour.customer_cohorts(incremented_warehouse(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard measures for every mix of month, region, category and segment, with subtotals."""
    return cube.sales_cube(base_warehouse(spark, folder))


def export_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the batch lines that the warehouse could not map, one folder per batch, and
    read them back."""
    rejects = sales_files.unmapped_lines(incremented_warehouse(spark, folder))
    path = fresh_folder(spark, "rejects")
    if not write_rejects(rejects, path, ["batch_id"]):
        return rejects
    return spark.read.schema(rejects.schema).parquet(path).select(*rejects.columns)


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Store the reporting views over the warehouse with all batches, and read each
    customer's totals from them in another session."""
    database = "ledgerline_" + fresh_folder(spark, "views").rsplit("-", 1)[-1]
    stored_views.publish_views(spark, incremented_warehouse(spark, folder), database)
    totals = ["total_discount", "total_profit", "total_sales"]
    members = spark.newSession().table(f"{database}.customer_totals")
    return members.groupBy("customer_key").agg(*[F.sum(t).cast("decimal(20,2)").alias(t) for t in totals])


# ----------------------------------------------------------------------------- audits


def reconcile_load(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines per region and month, split into loaded, merged and rejected."""
    return audits.reconcile_load(base_warehouse(spark, folder))


def attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, products and places whose attributes disagree between lines."""
    return audits.attribute_conflicts(_staged(spark, folder), _batch_lines(spark, folder))


# ------------------------------------------------------------------ staged-line operators

MEDIAN_MEASURES = ["discount", "quantity_ordered_new", "product_base_margin"]


def trim_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Staged labels without stray outer spaces."""
    return cleaning.trim_labels(_staged(spark, folder)).select("row_id", *cleaning.LABELS)


def pad_postal_code(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct postal code with its zero-padded text."""
    return _staged(spark, folder).select("postal_code").distinct().withColumn(
        "postal_text", pad_postal_text("postal_code")
    )


def default_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Staged discount and quantity with NULL replaced by zero."""
    return wh_plan.default_measures(_staged(spark, folder)).select("row_id", "discount", "quantity_ordered_new")


def flag_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order of the staged lines with its return flag."""
    orders = _staged(spark, folder).select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return wh_plan.flag_returns(orders, read_table(spark, folder, "order_returns")).select("order_id", "is_returned")


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Type and non-NULL count of each staged column; a ten-row preview of the staged
    lines is written beside it."""
    staged = _staged(spark, folder)
    cleaning.preview(staged).write.mode("errorifexists").parquet(fresh_folder(spark, "preview"))
    return cleaning.profile_table(staged)


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per staged column and rows with any NULL."""
    return cleaning.null_audit(_staged(spark, folder))


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Staged measures with NULLs filled by the exact column median."""
    staged = _staged(spark, folder)
    return cleaning.impute_median(staged, MEDIAN_MEASURES).select("row_id", *MEDIAN_MEASURES)


def impute_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Staged measures with NULLs filled by an approximate column median."""
    staged = _staged(spark, folder)
    return cleaning.impute_median_approx(staged, MEDIAN_MEASURES).select("row_id", *MEDIAN_MEASURES)


def delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order to shipment of each staged line."""
    return cleaning.delivery_days(_staged(spark, folder)).select("row_id", "order_date", "ship_date", "delivery_days")


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense ids 1..n for the distinct customer keys of the staged lines."""
    keys = (
        _staged(spark, folder)
        .select(F.col("customer_id").alias("customer_key"))
        .where(F.col("customer_key").isNotNull())
        .distinct()
    )
    return number_rows(keys, ["customer_key"], "id", 1)


def canonical_members(spark: SparkSession, folder: str) -> DataFrame:
    """One product per natural key (margin left out) with its smallest margin."""
    products = base_warehouse(spark, folder).table("dim_product")
    texts = wh_plan.PRODUCT_TEXT
    return products.groupBy(*[fold(c).alias(f"_f_{c}") for c in texts]).agg(
        *[display(c).alias(c) for c in texts], F.min("product_base_margin").alias("product_base_margin")
    ).select(*texts, "product_base_margin")


__all__ = sorted(
    name
    for name, value in list(globals().items())
    if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_")
)
