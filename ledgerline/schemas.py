"""Declared schemas of the staging tables and the names shared by the loaders."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(10, 2)

# The 25 columns of a staged order line, in file order.
ORDER_LINE_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("order_priority", StringType()),
        StructField("discount", MONEY),
        StructField("unit_price", MONEY),
        StructField("shipping_cost", MONEY),
        StructField("customer_id", LongType()),
        StructField("customer_name", StringType()),
        StructField("ship_mode", StringType()),
        StructField("customer_segment", StringType()),
        StructField("product_category", StringType()),
        StructField("product_sub_category", StringType()),
        StructField("product_container", StringType()),
        StructField("product_name", StringType()),
        StructField("product_base_margin", MONEY),
        StructField("country", StringType()),
        StructField("region", StringType()),
        StructField("state_or_province", StringType()),
        StructField("city", StringType()),
        StructField("postal_code", IntegerType()),
        StructField("order_date", DateType()),
        StructField("ship_date", DateType()),
        StructField("profit", MONEY),
        StructField("quantity_ordered_new", IntegerType()),
        StructField("sales", MONEY),
        StructField("order_id", LongType()),
    ]
)

RETURN_SCHEMA = StructType(
    [StructField("order_id", LongType()), StructField("status", StringType())]
)

MANAGER_SCHEMA = StructType(
    [StructField("region", StringType()), StructField("manager", StringType())]
)

ORDER_LINE_FIELDS = [f.name for f in ORDER_LINE_SCHEMA.fields]

# Renames applied after header normalization of a later sales file.
BATCH_RENAMES = {
    "customer_id": "customer_key",
    "product_sub_category": "product_subcategory",
    "shipping_cost": "ship_cost",
}

# The six numeric measures of a fact line, in the order the correlation matrix uses.
MEASURES = ["profit", "sales", "unit_price", "ship_cost", "discount", "quantity_ordered_new"]

# The fact table's columns, in stored order.
FACT_COLUMNS = [
    "line_id",
    "order_id",
    "product_id",
    "ship_mode_id",
    "order_priority_id",
    "customer_id",
    "organized_region_id",
    "region_id",
    "profit",
    "sales",
    "ship_date",
    "is_returned",
    "unit_price",
    "order_date",
    "ship_cost",
    "discount",
    "quantity_ordered_new",
]

DIMENSION_TABLES = [
    "dim_order_priority",
    "dim_ship_mode",
    "dim_product",
    "dim_customer",
    "dim_date",
    "dim_region",
    "dim_manager",
    "dim_organized_region",
]
