"""The full load on hand-built lines: members, merging, rejects, return flags, keys."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import analysis
from ledgerline.plans import questions
from ledgerline.plans import warehouse as wh_plan
from rows import frames, line


def load(spark, scratch, lines, **kw):
    orders, returns, managers = frames(spark, lines, **kw)
    return wh_plan.full_warehouse_load(spark, orders, returns, managers, os.path.join(scratch, "wh"))


@pytest.fixture(scope="module")
def wh(spark):
    import tempfile

    lines = [
        line(row_id=1),
        line(row_id=2, order_priority="Low "),
        line(row_id=3, order_priority=" low", sales=Decimal("21.00")),
        # equal to row 1 but for row_id: merges in the full load
        line(row_id=4),
        # one product with two margins
        line(row_id=5, product_base_margin=Decimal("0.30"), sales=Decimal("5.00")),
        # one customer key in two segments
        line(row_id=6, customer_segment="Corporate", sales=Decimal("6.00")),
        # rejected lines
        line(row_id=7, order_date=dt.date(2016, 1, 2)),
        line(row_id=8, city=None),
        line(row_id=9, region="North"),
        line(row_id=10, order_priority=None),
        line(row_id=11, order_id=101, region="West", sales=Decimal("30.00")),
    ]
    returns = [(100, "Returned"), (100, "Replacement Sent"), (100, "returned "), (999, "Returned")]
    scratch = tempfile.mkdtemp(prefix="wh-")
    orders, ret, managers = frames(spark, lines, returns=returns)
    return wh_plan.full_warehouse_load(spark, orders, ret, managers, os.path.join(scratch, "wh"))


def test_labels_fold_into_one_member(wh):
    priorities = wh.table("dim_order_priority").collect()
    labels = sorted((r["order_priority"] is None, r["order_priority"]) for r in priorities)
    assert [x[1] for x in labels] == ["Low", None]


def test_distinct_lines_merge_and_variants_stay(wh):
    fact = wh.fact
    # rows 1 and 4 merge; 2 and 3 differ in sales only through row 3; row 2 equals row 1 after folding
    assert fact.count() == 5
    assert fact.select("line_id").distinct().count() == 5
    assert fact.filter(F.col("line_id") <= 0).count() == 0


def test_two_margins_give_two_members_and_fact_uses_lowest(wh):
    products = wh.table("dim_product").orderBy("product_base_margin").collect()
    assert [r["product_base_margin"] for r in products] == [Decimal("0.30"), Decimal("0.40")]
    ids = {r["product_id"] for r in wh.fact.select("product_id").collect()}
    assert ids == {products[0]["product_id"]}


def test_customer_key_in_two_segments_gives_two_members(wh):
    members = wh.table("dim_customer").filter(F.col("customer_key") == 7).collect()
    assert sorted(r["customer_segment"] for r in members) == ["Consumer", "Corporate"]


def test_rejects_name_first_failing_check(wh):
    got = {r["row_id"]: r["reason"] for r in wh.table("rejects").collect()}
    assert got == {7: "order_date", 8: "place", 9: "sales_region", 10: "order_priority"}


def test_staged_lines_reconcile(wh):
    staged = wh.table("staging_order").count()
    rejects = wh.table("rejects").count()
    fact = wh.fact.count()
    merged = staged - rejects - fact
    assert merged == 2  # row 4 merges with row 1, row 2 with row 1 after folding labels


def test_return_flags_once_per_order(wh):
    flags = {r["order_id"]: r["is_returned"] for r in wh.fact.select("order_id", "is_returned").distinct().collect()}
    assert flags == {100: 1, 101: 0}


def test_integrity_holds(wh):
    assert wh_plan.check_integrity(wh.store).filter(F.col("violations") > 0).count() == 0


def test_postal_code_padded(wh):
    assert {r["postal_code"] for r in wh.table("dim_region").collect()} == {"02102"}


@pytest.mark.parametrize("other", ["Lou Park", None])
def test_two_managers_fail_before_writing(spark, scratch, other):
    orders, returns, managers = frames(spark, [line()], managers=(("East", "Mia Hart"), ("east ", other)))
    target = os.path.join(scratch, "wh")
    with pytest.raises(wh_plan.IntegrityError):
        wh_plan.full_warehouse_load(spark, orders, returns, managers, target)
    assert not os.path.exists(target)


def test_rerun_gives_same_tables(spark, scratch):
    lines = [line(row_id=i, customer_id=i % 3, sales=Decimal(i)) for i in range(1, 30)]
    a = load(spark, os.path.join(scratch, "a"), lines)
    b = load(spark, os.path.join(scratch, "b"), lines)
    for name in wh_plan.DIMENSION_TABLES + ["fact_sales"]:
        assert a.table(name).exceptAll(b.table(name)).count() == 0
        assert b.table(name).exceptAll(a.table(name)).count() == 0


def test_ranks_share_and_leave_gaps(spark, scratch):
    lines = [
        line(row_id=1, product_sub_category="A", sales=Decimal("10.00")),
        line(row_id=2, product_sub_category="B", sales=Decimal("10.00")),
        line(row_id=3, product_sub_category="C", sales=Decimal("5.00")),
    ]
    wh = load(spark, scratch, lines)
    got = [(r["product_subcategory"], r["sales_rank"]) for r in questions.rank_subcategories(wh).collect()]
    assert got == [("A", 1), ("B", 1), ("C", 3)]


def test_returned_ranking_differs_from_line_ranking(spark, scratch):
    lines = [line(row_id=i, order_id=500, product_sub_category="Busy", sales=Decimal(i)) for i in range(1, 5)]
    lines += [line(row_id=9, order_id=100, product_sub_category="Quiet")]
    wh = load(spark, scratch, lines)
    by_returns = [r["product_subcategory"] for r in questions.rank_returned_subcategories(wh, 5, "returned").collect()]
    by_lines = [r["product_subcategory"] for r in questions.rank_returned_subcategories(wh, 5, "lines").collect()]
    assert by_returns[0] == "Quiet" and by_lines[0] == "Busy"


def test_a_repeated_key_is_one_violation(spark, scratch):
    orders, returns, managers = frames(spark, [line(row_id=1), line(row_id=2, customer_id=8, sales=None)])
    wh = wh_plan.full_warehouse_load(spark, orders, returns, managers, scratch + "/wh")
    wh.store.append(wh.table("dim_customer").limit(1), "dim_customer")
    counts = {r["check"]: r["violations"] for r in wh_plan.check_integrity(wh.store).collect()}
    assert counts.pop("pk_dim_customer") == 1 and not any(counts.values())


def test_box_plot_counts_lines_without_sales(spark, scratch):
    lines = [line(row_id=1), line(row_id=2, customer_id=8, sales=None), line(row_id=3, product_category="Technology", product_name="Phone", sales=None)]
    orders, returns, managers = frames(spark, lines)
    wh = wh_plan.full_warehouse_load(spark, orders, returns, managers, scratch + "/wh")
    rows = [(r["product_category"], r["line_count"], r["median"], r["outlier_count"]) for r in analysis.sales_distribution(wh).collect()]
    assert rows == [("Furniture", 2, 20.0, 0), ("Technology", 1, None, 0)]
