"""The incremental load and its stream: new members, rejects, reloads and restarts.

All batch lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import incremental, member_totals
from ledgerline.plans import warehouse as wh_plan
from ledgerline.schemas import ORDER_LINE_SCHEMA
from ledgerline.sources.store import WarehouseStore
from rows import BASE, frames, line

TEXT_FIELDS = [f.name for f in ORDER_LINE_SCHEMA.fields]
BATCH_SCHEMA = "batch_id bigint, loaded_at timestamp, " + ", ".join(f"{n} string" for n in TEXT_FIELDS)


def batch_line(batch_id, loaded_at, **changes):
    row = dict(BASE)
    row.update(changes)
    text = [None if row[n] is None else str(row[n]) for n in TEXT_FIELDS]
    return (batch_id, loaded_at, *text)


T1 = dt.datetime(2016, 1, 9, 7, 0)
T2 = dt.datetime(2016, 1, 16, 7, 0)
T2B = dt.datetime(2016, 1, 18, 7, 0)


def batch_rows():
    return [
        batch_line(1, T1, row_id=1, order_id="1,000", customer_id="7", order_date="2016-01-05"),
        batch_line(1, T1, row_id=2, customer_id="55", customer_name="New Person", order_date="2016-01-06",
                   postal_code="02102"),
        batch_line(1, T1, row_id=3, product_name="  ", order_date="2016-01-06"),
        batch_line(2, T2, row_id=1, customer_id="56", state_or_province="Far State", postal_code="2102.0",
                   order_date="2016-02-30", region="North"),
        batch_line(2, T2B, row_id=1, customer_id="56", state_or_province="Far State", postal_code="2102.0",
                   order_date="2016-02-30", region="North"),
    ]


@pytest.fixture(scope="module")
def loaded(spark):
    scratch = tempfile.mkdtemp(prefix="inc-")
    orders, returns, managers = frames(spark, [line(row_id=1), line(row_id=2, customer_id=8)])
    wh = wh_plan.full_warehouse_load(spark, orders, returns, managers, os.path.join(scratch, "wh"))
    before = {n: wh.table(n).collect() for n in wh_plan.DIMENSION_TABLES}
    lines = spark.createDataFrame(batch_rows(), BATCH_SCHEMA)
    incremental.load_increment(wh, lines, returns)
    return wh, lines, returns, before


def snapshot(wh):
    tables = {n: sorted(map(tuple, wh.table(n).collect()), key=repr) for n in wh_plan.DIMENSION_TABLES}
    tables["fact_sales"] = sorted(map(tuple, wh.fact.collect()), key=repr)
    return tables


def test_existing_members_keep_their_ids(loaded):
    wh, _, _, before = loaded
    for name, rows in before.items():
        now = set(map(tuple, wh.table(name).collect()))
        assert set(map(tuple, rows)) <= now


def test_new_customers_get_ids_above_the_maximum(loaded):
    wh, _, _, before = loaded
    old_max = max(r["customer_id"] for r in before["dim_customer"])
    new = wh.table("dim_customer").filter(F.col("customer_key").isin(55, 56)).collect()
    assert len(new) == 2 and min(r["customer_id"] for r in new) == old_max + 1


def test_new_sales_region_has_no_manager(loaded):
    wh = loaded[0]
    north = wh.table("dim_organized_region").filter(F.col("org_region") == "North").collect()
    assert len(north) == 1 and north[0]["manager_id"] is None


def test_blank_key_goes_to_rejects_and_the_rest_load(loaded):
    wh, lines, _, _ = loaded
    got = {(r["batch_id"], r["row_id"]) for r in incremental.loaded_lines(wh, lines).collect()}
    assert got == {(1, 1), (1, 2), (2, 1)}
    rejects = wh.store.visible_parts("batch_rejects").collect()
    assert [(r["batch_id"], r["row_id"]) for r in rejects] == [(1, 3)]


def test_batch_values_are_cleaned(loaded):
    wh, lines, _, _ = loaded
    rows = {(r["batch_id"], r["row_id"]): r for r in incremental.loaded_lines(wh, lines).collect()}
    assert rows[(1, 1)]["order_id"] == 1000 and rows[(1, 1)]["is_returned"] == 0
    assert rows[(2, 1)]["postal_code"] == "02102" and rows[(2, 1)]["order_date"] is None


def test_dates_added_without_gaps(loaded):
    wh = loaded[0]
    dates = {r["date"] for r in wh.table("dim_date").filter(F.year("date") == 2016).collect()}
    assert dates == {dt.date(2016, 1, 5), dt.date(2016, 1, 6)}


def test_reload_changes_nothing(loaded):
    wh, lines, returns, _ = loaded
    before = snapshot(wh)
    incremental.load_increment(wh, lines, returns)
    assert snapshot(wh) == before


def text_delivery(folder, batch_id, delivered, columns, rows):
    """A made-up pipe-delimited file with display headers in the given order."""
    path = os.path.join(folder, f"batch_id={batch_id}", f"delivered={delivered}")
    os.makedirs(path)
    with open(os.path.join(path, "sales.csv"), "w", encoding="utf-8") as out:
        out.write("|".join(c.replace("_", " ").title() for c in columns) + "\n")
        for changes in rows:
            values = {**BASE, "product_name": "Desk chair", **changes}
            out.write("|".join("" if values[c] is None else str(values[c]) for c in columns) + "\n")


@pytest.fixture()
def fresh(spark, scratch):
    orders, returns, managers = frames(spark, [line(row_id=1), line(row_id=2, customer_id=8)])
    return wh_plan.full_warehouse_load(spark, orders, returns, managers, os.path.join(scratch, "wh")), returns


def visible(wh):
    """The batch lines that readers see; the stored totals must be those of all visible lines."""
    kept = member_totals.merged_totals(wh.store, "customer_id")
    summed = wh.fact.groupBy("customer_id").agg(*[F.expr(t).alias(n) for n, t in member_totals.TOTALS.items()])
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, summed.collect()))
    rows = wh.store.fact().filter("batch_id > 0").select("batch_id", "source_row_id", "quantity_ordered_new").collect()
    return sorted(map(tuple, rows))


def test_redelivery_replaces_only_its_own_batch(spark, fresh):
    wh, returns = fresh
    both = [batch_line(b, T1, row_id=1, quantity_ordered_new=2) for b in (1, 2)]
    incremental.load_increment(wh, spark.createDataFrame(both, BATCH_SCHEMA), returns)
    again = [batch_line(1, T2, row_id=1, quantity_ordered_new=5)]
    incremental.load_increment(wh, spark.createDataFrame(again, BATCH_SCHEMA), returns)
    assert visible(wh) == [(1, 1, 5), (2, 1, 2)]


def test_delivery_in_several_files_is_completed(spark, fresh):
    wh, returns = fresh
    files = [[batch_line(1, T1, row_id=r, quantity_ordered_new=r) for r in rows] for rows in ((1, 2), (2, 3), (1, 2))]
    for rows in files:
        incremental.load_increment(wh, spark.createDataFrame(rows, BATCH_SCHEMA), returns)
    assert visible(wh) == [(1, 1, 1), (1, 2, 2), (1, 3, 3)]
    assert wh.store.fact().select("line_id").distinct().count() == wh.store.fact().count()


def test_large_row_and_batch_numbers_load(spark, fresh):
    wh, returns = fresh
    rows = [batch_line(2**31, T1, row_id=2**40), batch_line(2**31, T1, row_id=2**40 + 1)]
    incremental.load_increment(wh, spark.createDataFrame(rows, BATCH_SCHEMA), returns)
    assert [r[:2] for r in visible(wh)] == [(2**31, 2**40), (2**31, 2**40 + 1)]


def test_a_new_batch_reads_no_stored_lines(spark, fresh, monkeypatch):
    wh, returns = fresh
    incremental.load_increment(wh, spark.createDataFrame([batch_line(1, T1, row_id=1)], BATCH_SCHEMA), returns)

    def stored_lines(*args, **kwargs):
        raise AssertionError("lines of other batches were read")

    with monkeypatch.context() as patch:
        patch.setattr(WarehouseStore, "fact", stored_lines)
        patch.setattr(WarehouseStore, "visible_parts", stored_lines)
        incremental.load_increment(wh, spark.createDataFrame([batch_line(2, T1, row_id=1)], BATCH_SCHEMA), returns)
    assert [r[:2] for r in visible(wh)] == [(1, 1), (2, 1)]
    ids = [r["line_id"] for r in wh.store.fact().collect()]
    assert len(set(ids)) == len(ids) == 4 and wh.store.last_line_id() == max(ids)


def test_a_batch_without_new_members_adds_no_member_file(spark, fresh):
    wh, returns = fresh
    files = lambda: {n: len(wh.table(n).inputFiles()) for n in wh_plan.DIMENSION_TABLES if n != "dim_date"}
    before = files()
    known = spark.createDataFrame([batch_line(9, T2, row_id=1, customer_id="7")], BATCH_SCHEMA)
    incremental.load_increment(wh, known, returns)
    assert files() == before and wh.store.fact(batches=[9]).count() == 1
