"""Readers and writers: pipe-delimited staging files and exported reports."""

from __future__ import annotations

import os

import pytest

from ledgerline.sources import staging


def write(path, text: str, newline_at_end: bool = True):
    data = text.replace("\n", "\r\n")
    if not newline_at_end:
        data = data.rstrip("\r\n")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(data)


HEADER = "|".join(f"c{i}" for i in range(25))
# Made-up order lines: one with commas, quotes, accents and a registered sign in the name.
ROW_1 = "1|Low |0.05|10.00|1.50|7|Zoë \"Q\", Ltd|Regular Air|Consumer|Furniture|Chairs|Small Box|Chair, \"Ergo\" ®|0.40|Veridia|East|Harbor|Porton|2102|2015-03-02|2015-03-05|3.00|2|20.00|100"
ROW_2 = "2|High||10.00|1.50|8|Bo|Regular Air|Consumer|Furniture|Chairs|Small Box|Stool|0.40|Veridia|West|Harbor|Porton||2015-03-02|2015-03-05|-3.00||20.00|101"


def test_stage_orders_reads_every_value(spark, scratch):
    a, b = os.path.join(scratch, "a.csv"), os.path.join(scratch, "b.csv")
    write(a, HEADER + "\n" + ROW_1 + "\n")
    write(b, HEADER + "\n" + ROW_2, newline_at_end=False)
    rows = {r["row_id"]: r for r in staging.stage_orders(spark, [a, b], os.path.join(scratch, "t")).collect()}
    assert rows[1]["customer_name"] == 'Zoë "Q", Ltd'
    assert rows[1]["product_name"] == 'Chair, "Ergo" ®'
    assert rows[1]["order_priority"] == "Low "
    assert rows[1]["order_id"] == 100
    assert rows[2]["discount"] is None and rows[2]["postal_code"] is None and rows[2]["order_id"] == 101


def test_stage_orders_fails_on_bad_field(spark, scratch):
    a = os.path.join(scratch, "a.csv")
    write(a, HEADER + "\n" + ROW_1.replace("|2102|", "|abc|") + "\n")
    with pytest.raises(Exception):
        staging.stage_orders(spark, [a], os.path.join(scratch, "t"))


def test_stage_returns_and_managers(spark, scratch):
    r, m = os.path.join(scratch, "r.csv"), os.path.join(scratch, "m.csv")
    write(r, "Order ID|Status\n100|Returned\n100|returned \n101|\n")
    write(m, "Region|Manager\nEast|Mia Hart\nEast|Mia Hart\n")
    ret = staging.stage_returns(spark, r, os.path.join(scratch, "tr")).collect()
    assert sorted((x["order_id"], x["status"]) for x in ret) == [(100, "Returned"), (100, "returned "), (101, None)]
    assert staging.stage_managers(spark, m, os.path.join(scratch, "tm")).count() == 2


def test_header_columns(spark, scratch):
    path = os.path.join(scratch, "h.csv")
    with open(path, "w") as fh:
        fh.write(" Row Id,Customer Id ,Product Sub-Category,Shipping Cost,Quantity ordered new\n1,2,x,3,4\n")
    got = [tuple(r) for r in staging.header_columns(spark, path).collect()]
    assert got == [
        (1, "row_id"),
        (2, "customer_key"),
        (3, "product_subcategory"),
        (4, "ship_cost"),
        (5, "quantity_ordered_new"),
    ]


def test_sales_files_read_by_header_name(spark, scratch):
    path, other = os.path.join(scratch, "sales.csv"), os.path.join(scratch, "other.csv")
    # Made-up sales file with display headers in a shuffled order.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('Order ID,Row Id,Customer Id,Sales,Product Name\n"150,000,069",7, 12 ,19.725,"Chair, ""Ergo"""\n')
    # Another order of columns, and a line break inside a field.
    with open(other, "w", encoding="utf-8") as fh:
        fh.write('Row Id,Product Name,Order ID,Sales,Customer Id\n8,"Lamp,\nlarge",5,1,3\n')
    arrived = [staging.SalesFile(4, path, 1_000_000), staging.SalesFile(5, f"file://{other}", 2_000_000)]
    lines = staging.read_arrived_files(spark, arrived, ",")
    assert set(lines.columns) == {"order_id", "row_id", "customer_key", "sales", "product_name", "batch_id", "loaded_at"}
    assert [r["product_name"] for r in lines.filter("batch_id = 5 and order_id = '5' and row_id = '8'").collect()] == ["Lamp,\nlarge"]
    row = lines.filter("batch_id = 4").select(
        staging.clean_order_id("order_id").alias("order_id"),
        staging.strict_integer("customer_key").alias("customer_key"),
        staging.strict_money("sales").alias("sales"),
        "product_name",
    ).first()
    assert row["order_id"] == 150000069 and row["customer_key"] == 12
    assert str(row["sales"]) == "19.73" and row["product_name"] == 'Chair, "Ergo"'
