"""Hand-built order lines for edge-case tests. All names and values are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.schemas import MANAGER_SCHEMA, ORDER_LINE_SCHEMA, RETURN_SCHEMA

BASE = {
    "row_id": 1,
    "order_priority": "Low",
    "discount": Decimal("0.05"),
    "unit_price": Decimal("10.00"),
    "shipping_cost": Decimal("1.50"),
    "customer_id": 7,
    "customer_name": "Ada Quill",
    "ship_mode": "Regular Air",
    "customer_segment": "Consumer",
    "product_category": "Furniture",
    "product_sub_category": "Chairs",
    "product_container": "Small Box",
    "product_name": "Desk chair, \"Ergo\" ®",
    "product_base_margin": Decimal("0.40"),
    "country": "Veridia",
    "region": "East",
    "state_or_province": "Harbor State",
    "city": "Porton",
    "postal_code": 2102,
    "order_date": dt.date(2015, 3, 2),
    "ship_date": dt.date(2015, 3, 5),
    "profit": Decimal("3.00"),
    "quantity_ordered_new": 2,
    "sales": Decimal("20.00"),
    "order_id": 100,
}


def line(**changes):
    row = dict(BASE)
    row.update(changes)
    return tuple(row[f.name] for f in ORDER_LINE_SCHEMA.fields)


def frames(spark, lines, returns=((100, "Returned"),), managers=(("East", "Mia Hart"), ("West", "Noor Vale"))):
    return (
        spark.createDataFrame(list(lines), ORDER_LINE_SCHEMA),
        spark.createDataFrame(list(returns), RETURN_SCHEMA),
        spark.createDataFrame(list(managers), MANAGER_SCHEMA),
    )
