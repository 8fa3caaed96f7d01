"""Physical plans: no Python in the hot path, pruned scans, pushed filters, and no
single-task window over fact lines."""

from __future__ import annotations

import os
import re

import pytest

from ledgerline import jobs
from ledgerline.operators.keys import surrogate_keys
from ledgerline.plans import analysis, dashboard, questions
from ledgerline.plans import warehouse as wh_plan
from ledgerline.sources.tables import read_inputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "name",
    [
        "top_customers_in_region",
        "summary_by_state",
        "sales_distribution",
        "state_sales_race",
        "correlation_matrix",
        "incremental_batch_load",
        "read_batch",
        "anova",
    ],
)
def test_no_python_in_plans(spark, folder, name):
    text = plan(getattr(jobs, name)(spark, folder))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.fixture()
def whole_text(spark):
    """Plans that name every filter in full, however long the session's column numbers are."""
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_fact_scan_is_pruned_and_filtered(spark, folder, whole_text):
    text = plan(jobs.orders_to_date(spark, folder))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 1, text
    scan = scans[0]
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in scan
    assert "PartitionFilters:" in scan and "= base" in scan
    assert re.search(r"order_month#\d+ >= 201501\).*order_month#\d+ <= 201503\)", scan), scan
    assert scan.split("ReadSchema: ")[-1] == "struct<order_id:bigint,order_date:date>"


@pytest.mark.parametrize("name", ["customer_totals", "summary_by_state", "sales_totals", "dimension_check"])
def test_totals_read_no_fact_line(spark, folder, name):
    wh = jobs.base_warehouse(spark, folder)
    made = {
        "customer_totals": lambda: questions.customer_totals(wh),
        "summary_by_state": lambda: analysis.summarize(wh, "state_or_province"),
        "sales_totals": lambda: dashboard.sales_totals(wh),
        "dimension_check": lambda: dashboard.dimension_check(wh, "product_category"),
    }[name]()
    files = made.inputFiles()
    assert any("/member_totals/" in f for f in files) and not any("/fact_sales/" in f for f in files), files


def test_running_totals_are_windowed_per_state(spark, folder):
    text = plan(jobs.cumulative_state_sales(spark, folder))
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert windows and all("windowspecdefinition(state_or_province" in line for line in windows), text


def test_places_are_filtered_before_orders_are_grouped(spark, folder):
    """The join to the wanted region stands below every aggregate (plans print from the top)."""
    text = plan(jobs.top_customers_in_region(spark, folder))
    assert "LeftSemi" in text and text.index("LeftSemi") > text.rindex("HashAggregate("), text


def test_fact_lines_are_shuffled_without_labels(spark, folder):
    """Whichever lookups are too large to broadcast, long names do not travel with every line."""
    inputs = read_inputs(spark, folder)
    staged, returns, managers = wh_plan.stage_inputs(*inputs.values())
    dims = jobs.base_warehouse(spark, folder).dims()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200")
    try:
        fact = wh_plan.build_fact(staged, returns, managers, dims)
        text = spark._jvm.PythonSQLUtils.explainString(fact._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = [columns for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text) if "sales#" in columns]
    late = [columns for columns in moved if "order_priority_id#" in columns]
    assert late, text
    assert not any(re.search(r"product_name|customer_name|city|_f_product|_f_place", columns) for columns in late), late


def test_long_labels_are_folded_per_spelling_and_not_per_line(spark, folder):
    inputs = read_inputs(spark, folder)
    staged, returns, managers = wh_plan.stage_inputs(*inputs.values())
    fact = wh_plan.build_fact(staged, returns, managers, jobs.base_warehouse(spark, folder).dims())
    text = spark._jvm.PythonSQLUtils.explainString(fact._jdf.queryExecution(), "formatted")
    assert "xxhash64(" in text and not re.search(r"lower\(trim\((product_name|customer_name|city)", text), text


def test_a_few_numbered_rows_make_one_file(spark, scratch):
    rows = spark.createDataFrame([(name,) for name in "dbca"], "name string")
    numbered = surrogate_keys(rows, ["name"], "id", start=5)
    numbered.write.parquet(f"{scratch}/members")
    assert len([f for f in os.listdir(f"{scratch}/members") if f.endswith(".parquet")]) == 1
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/members").orderBy("id").collect()] == [("a", 5), ("b", 6), ("c", 7), ("d", 8)]
