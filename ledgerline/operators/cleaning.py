"""Cleaning and profiling operators: label trimming, delivery days, NULL audits, table
profiles and median imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.labels import trimmed
from ledgerline.operators.quantiles import exact_quantiles

LABELS = ["order_priority", "ship_mode", "customer_segment", "product_category", "region"]


def trim_labels(df: DataFrame, cols: Sequence[str] = LABELS) -> DataFrame:
    """Remove leading and trailing spaces from the named text labels."""
    return df.withColumns({c: trimmed(c) for c in cols})


def delivery_days(df: DataFrame) -> DataFrame:
    """Add ``delivery_days``: ship date minus order date in whole days, not clamped."""
    return df.withColumn("delivery_days", F.datediff("ship_date", "order_date"))


def null_audit(df: DataFrame) -> DataFrame:
    """NULLs per column and the number of rows with any NULL, in one pass.

    One aggregate computes every count; the result is reshaped into one row per column
    plus a ``*`` row for rows holding at least one NULL.
    """
    cols = df.columns
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(cols)]
    aggs.append(F.count_if(any_null).alias(f"_{len(cols)}"))
    wide = df.agg(*aggs)
    names = cols + ["*"]
    rows = [
        F.struct(F.lit(n).alias("column_name"), F.col(f"_{i}").cast("bigint").alias("null_count"))
        for i, n in enumerate(names)
    ]
    return wide.select(F.inline(F.array(*rows)))


def profile_table(df: DataFrame) -> DataFrame:
    """Each column's position, name, simple type name and non-NULL count (one pass)."""
    fields = df.schema.fields
    wide = df.agg(*[F.count(F.col(f.name)).alias(f"_{i}") for i, f in enumerate(fields)])
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_{i}").cast("bigint").alias("non_null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.inline(F.array(*rows)))


def preview(df: DataFrame, rows: int = 10) -> DataFrame:
    """The first rows of a table, for a quick look."""
    return df.limit(rows)


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    stacked = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    return df.selectExpr(f"stack({len(cols)}, {stacked}) AS (column_name, value)")


def column_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact median of each column (mean of the two middle values for an even count),
    as rows of (column_name, median); a column with no value is absent."""
    q = exact_quantiles(_long_values(df, cols), ["column_name"], "value", [0.5])
    return q.select("column_name", F.col("q_0").alias("median"))


def column_medians_approx(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate median of each column from a quantile sketch (rank error at most
    1/accuracy of the count), as rows of (column_name, median)."""
    return (
        _long_values(df, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column_name")
        .agg(F.percentile_approx("value", 0.5, accuracy).alias("median"))
    )


def impute_with(df: DataFrame, cols: Sequence[str], medians: DataFrame) -> DataFrame:
    """Fill NULLs of ``cols`` (as double) with their column's value in ``medians``.

    Each fill value is a scalar subquery over the small medians table, so the rows are
    not joined or shuffled.
    """
    fills = {
        c: F.coalesce(
            F.col(c).cast("double"),
            medians.filter(F.col("column_name") == F.lit(c)).agg(F.first("median")).scalar(),
        )
        for c in cols
    }
    return df.withColumns(fills)


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULLs of the measure columns with the exact column median."""
    return impute_with(df, cols, column_medians(df, cols))


def impute_median_approx(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Fill NULLs of the measure columns with an approximate column median."""
    return impute_with(df, cols, column_medians_approx(df, cols, accuracy))


# --------------------------------------------------------------------- check SQL

TRIMMED_LABELS_SQL = """
SELECT row_id, trim(order_priority) AS order_priority, trim(ship_mode) AS ship_mode,
       trim(customer_segment) AS customer_segment, trim(product_category) AS product_category,
       trim(region) AS region
FROM order_lines
"""
PADDED_POSTAL_CODES_SQL = """
SELECT postal_code,
       lpad(CAST(postal_code AS VARCHAR), CAST(greatest(length(CAST(postal_code AS VARCHAR)), 5) AS INTEGER), '0') AS postal_text
FROM (SELECT DISTINCT postal_code FROM order_lines)
"""
DEFAULTED_MEASURES_SQL = """
SELECT row_id, CAST(coalesce(discount, 0) AS DECIMAL(10,2)) AS discount,
       CAST(coalesce(quantity_ordered_new, 0) AS INTEGER) AS quantity_ordered_new
FROM order_lines
"""
ORDER_RETURN_FLAGS_SQL = """
SELECT o.order_id, CASE WHEN r.order_id IS NULL THEN 0 ELSE 1 END AS is_returned
FROM (SELECT DISTINCT order_id FROM order_lines WHERE order_id IS NOT NULL) o
LEFT JOIN (SELECT DISTINCT order_id FROM order_returns WHERE lower(trim(status)) = 'returned') r
  ON o.order_id = r.order_id
"""
DELIVERY_DAYS_SQL = """
SELECT row_id, order_date, ship_date, CAST(ship_date - order_date AS INTEGER) AS delivery_days FROM order_lines
"""
MEASURE_MEDIAN_FILL_SQL = """
WITH m AS (
  SELECT median(CAST(discount AS DOUBLE)) AS d, median(CAST(quantity_ordered_new AS DOUBLE)) AS q,
         median(CAST(product_base_margin AS DOUBLE)) AS p
  FROM order_lines
)
SELECT row_id, coalesce(CAST(discount AS DOUBLE), m.d) AS discount,
       coalesce(CAST(quantity_ordered_new AS DOUBLE), m.q) AS quantity_ordered_new,
       coalesce(CAST(product_base_margin AS DOUBLE), m.p) AS product_base_margin
FROM order_lines, m
"""
NULL_COUNTS_SQL = """
SELECT column_name, null_count FROM (
  UNPIVOT (
    SELECT """ + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}"
    for c in [
        "row_id", "order_priority", "discount", "unit_price", "shipping_cost", "customer_id", "customer_name",
        "ship_mode", "customer_segment", "product_category", "product_sub_category", "product_container",
        "product_name", "product_base_margin", "country", "region", "state_or_province", "city", "postal_code",
        "order_date", "ship_date", "profit", "quantity_ordered_new", "sales", "order_id",
    ]
) + """ FROM order_lines
  ) ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
UNION ALL
SELECT '*' AS column_name, count(*) AS null_count FROM order_lines o
WHERE row_id IS NULL OR order_priority IS NULL OR discount IS NULL OR unit_price IS NULL OR shipping_cost IS NULL
   OR customer_id IS NULL OR customer_name IS NULL OR ship_mode IS NULL OR customer_segment IS NULL
   OR product_category IS NULL OR product_sub_category IS NULL OR product_container IS NULL
   OR product_name IS NULL OR product_base_margin IS NULL OR country IS NULL OR region IS NULL
   OR state_or_province IS NULL OR city IS NULL OR postal_code IS NULL OR order_date IS NULL
   OR ship_date IS NULL OR profit IS NULL OR quantity_ordered_new IS NULL OR sales IS NULL OR order_id IS NULL
"""
DENSE_CUSTOMER_KEY_IDS_SQL = """
SELECT customer_key, row_number() OVER (ORDER BY customer_key) AS id
FROM (SELECT DISTINCT customer_id AS customer_key FROM order_lines WHERE customer_id IS NOT NULL)
"""
