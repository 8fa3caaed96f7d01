"""Keeping a loaded warehouse up to date: sales files, late returns and stored views.

All order lines and files are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerline.plans import audits
from ledgerline.plans.late_returns import apply_returns
from ledgerline.plans.warehouse import check_integrity, full_warehouse_load
from ledgerline.schemas import ORDER_LINE_SCHEMA
from rows import BASE, frames, line

HEADERS = [f.name.replace("_", " ").title() for f in ORDER_LINE_SCHEMA.fields]


def sales_file(path, rows):
    """A pipe-delimited sales file with display headers; its text holds made-up values."""
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("|".join(HEADERS) + "\n")
        for changes in rows:
            values = [str(v) if v is not None else "" for v in {**BASE, **changes}.values()]
            out.write("|".join('"' + v.replace('"', '""') + '"' if set(v) & set('|"\n') else v for v in values) + "\n")
    return path


def lines_of(wh):
    return sorted(map(tuple, wh.store.fact().drop("line_id").collect()), key=repr)


def test_reconciled_lines_add_up(spark, scratch):
    lines = [line(row_id=1), line(row_id=2, order_priority=" LOW "), line(row_id=3, ship_mode=None), line(row_id=4, region=None)]
    wh = full_warehouse_load(spark, *frames(spark, lines), os.path.join(scratch, "wh"))
    rows = {r["region"]: r for r in audits.reconcile_load(wh).collect()}
    east = rows["east"]
    assert (east["staged_lines"], east["loaded_lines"], east["merged_lines"], east["rejected_lines"]) == (3, 1, 1, 1)
    assert (rows[None]["staged_lines"], rows[None]["rejected_lines"]) == (1, 1)

    # A key used twice and a lost member are both reported.
    wh.store.append(wh.table("dim_ship_mode").limit(1), "dim_ship_mode")
    wh.store.append(wh.store.read("fact_sales").withColumn("customer_id", F.lit(99).cast("bigint")), "fact_sales", ["batch_id", "delivery", "order_month"])
    found = {r["check"]: r["violations"] for r in check_integrity(wh.store).collect()}
    assert found["pk_dim_ship_mode"] == 1 and found["pk_fact_sales"] == 1
    assert found["fk_fact_sales_customer_id"] == 1 and found["fk_fact_sales_order_date"] == 0
