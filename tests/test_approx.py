"""Approximate variants stay within their stated error against the exact queries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.functions.labels import equals_ci


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_order_counts_within_five_percent_and_exact_when_small(spark, folder):
    exact = {r["product_subcategory"]: r["order_count"] for r in jobs.orders_by_subcategory(spark, folder).collect()}
    approx = {r["product_subcategory"]: r["approx_order_count"] for r in jobs.order_counts_approx(spark, folder).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        if n <= 100:
            assert approx[key] == n
        else:
            assert abs(approx[key] - n) <= 0.05 * n


def test_quartiles_are_sales_values_within_rank_error(spark, folder):
    wh = jobs.base_warehouse(spark, folder)
    from ledgerline.plans.star import star

    sales = star(wh, ["product"]).where(F.col("product_category").isNotNull() & F.col("sales").isNotNull())
    approx = jobs.sales_distribution_approx(spark, folder).collect()
    for row in approx:
        values = sorted(
            r["sales"] for r in sales.filter(equals_ci("product_category", row["product_category"])).select("sales").collect()
        )
        n = len(values)
        assert row["line_count"] == n
        for p, q in [(0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])]:
            ranks = [i for i, v in enumerate(values) if v == q]
            assert ranks, q
            assert min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1


def test_approximate_median_fill_uses_a_near_middle_value(spark, folder):
    exact = jobs.impute_median(spark, folder).agg(*[F.avg(c).alias(c) for c in ["discount", "product_base_margin"]]).first()
    approx = jobs.impute_median_approx(spark, folder).agg(*[F.avg(c).alias(c) for c in ["discount", "product_base_margin"]]).first()
    for c in ["discount", "product_base_margin"]:
        assert approx[c] == pytest.approx(exact[c], rel=0.01)
