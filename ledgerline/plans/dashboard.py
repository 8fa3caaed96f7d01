"""Dashboard measures: the figures behind the ten dashboard pages.

Text filters match a substring of the member's label ignoring case, as the pages'
``LIKE '%x%'`` filters do; date ranges include both ends. Filters on member labels are
applied to the (small) dimension before the join where possible, and Catalyst turns the
filtered left join into an inner join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.labels import contains_ci, equals_ci, starts_with_ci
from ledgerline.plans.star import lines, lines_of, member_totals, money_sum, orders, star, stored_totals
from ledgerline.plans.warehouse import WAREHOUSE_SQL, Warehouse

# Filter values of the dashboard pages. Text filters match a substring ignoring case;
# the places and names are ones the order data holds.
PAGE_FILTERS = {
    "category": "Furniture",
    "subcategory_category": "Technology",
    "priority": "Critical",
    "low_priority": "Low",
    "state": "Istzan",
    "other_state": "Rosela",
    "city_prefix": "Lo",
    "city": "Lodunville",
    "manager": "Belo",
    "customer_text": "Zanhol",
    "customer_name": "Zanhol Elamir",
    "postal_code": "04372",
    "year_start": "2015-01-01",
    "cutoff": "2015-03-01",
    "january_end": "2015-01-31",
    "february_first": "2015-02-01",
    "month_start": "2015-04-01",
    "month_end": "2015-04-30",
    "may_start": "2015-05-01",
    "may_end": "2015-05-31",
    "window_start": "2015-04-30",
    "window_end": "2015-06-01",
    "day": "2015-06-07",
    "other_day": "2015-05-05",
    "days": ["2015-01-05", "2015-01-06"],
    "largest_category": "Technology",
}


def _all(*conds: Column | None) -> Column | None:
    out = None
    for c in conds:
        if c is None:
            continue
        out = c if out is None else (out & c)
    return out


def _apply(df: DataFrame, cond: Column | None) -> DataFrame:
    return df if cond is None else df.filter(cond)


def _has(col: str, text: str | None) -> Column | None:
    return None if text is None else contains_ci(col, text)


# ---------------------------------------------------------------------------- page 1


def overview(wh: Warehouse, category: str | None = None) -> DataFrame:
    """Orders, customer members, sales and profit, optionally for categories containing
    ``category``. Always one row; no match gives zero counts and NULL sums."""
    groups = ["product"] if category else []
    df = _apply(star(wh, groups), _has("product_category", category))
    return df.agg(
        orders().alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        money_sum("sales").alias("total_sales"),
        money_sum("profit").alias("total_profit"),
    )


def overview_by_subcategory(wh: Warehouse, category: str = "Technology") -> DataFrame:
    """overview's measures per subcategory of categories containing ``category``."""
    df = _apply(star(wh, ["product"]), _has("product_category", category))
    return df.groupBy("product_subcategory").agg(
        orders().alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        money_sum("sales").alias("total_sales"),
        money_sum("profit").alias("total_profit"),
    )


# ---------------------------------------------------------------------------- page 2-3


def sales_by_region(wh: Warehouse, state: str) -> DataFrame:
    """Sales and profit per place region for lines in states containing ``state``."""
    df = _apply(stored_totals(wh, "place"), _has("state_or_province", state))
    return df.groupBy("region").agg(money_sum("sales").alias("total_sales"), money_sum("profit").alias("total_profit"))


_TOTAL_FIELDS = {
    "state_or_province": "place",
    "product_category": "product",
    "order_priority": "priority",
}


def sales_totals(wh: Warehouse, texts: dict[str, str] | None = None) -> DataFrame:
    """Total sales and profit, overall or for lines whose labels contain the ``texts`` (by label
    column: state, category or priority). One row; NULL sums when nothing matches."""
    texts = texts or {}
    if len(texts) < 2:
        field = next(iter(texts), "order_priority")
        df = _apply(stored_totals(wh, _TOTAL_FIELDS[field]), _has(field, texts.get(field)))
    else:
        df = wh.fact
        for field, text in texts.items():
            df = lines_of(wh, _TOTAL_FIELDS[field], _has(field, text), df)
    return df.agg(money_sum("sales").alias("total_sales"), money_sum("profit").alias("total_profit"))


# ---------------------------------------------------------------------------- page 4-5


def lines_by_city(
    wh: Warehouse,
    category: str = "Furniture",
    city_prefix: str = "",
    state: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Line counts per city, category, subcategory and priority under the filters."""
    places = _all(
        starts_with_ci("city", city_prefix) if city_prefix else None,
        _has("state_or_province", state),
        _has("city", city),
    )
    found = lines_of(wh, "product", _has("product_category", category), lines_of(wh, "place", places))
    return (
        member_totals(wh, ["place", "product", "priority"], {"_n": lines()}, found)
        .groupBy("city", "product_category", "product_subcategory", "order_priority")
        .agg(F.sum("_n").cast("bigint").alias("line_count"))
    )


def delivery_listing(wh: Warehouse, state: str) -> DataFrame:
    """State, manager and order date of every line in states containing ``state``."""
    df = _apply(star(wh, ["place", "sales_region"]), _has("state_or_province", state))
    return df.select("state_or_province", "manager_name", "order_date")


def ship_cost_range(
    wh: Warehouse,
    manager: str,
    start: dt.date | str,
    end: dt.date | str,
    priority: str = "Low",
) -> DataFrame:
    """Lowest and highest ship cost per state, order date and priority for lines of a
    manager, a date range and a priority."""
    df = star(wh, ["place", "sales_region", "priority"], wh.lines_between(start, end))
    cond = _all(_has("manager_name", manager), _has("order_priority", priority))
    return (
        _apply(df, cond)
        .groupBy("state_or_province", "order_date", "order_priority")
        .agg(F.min("ship_cost").alias("min_ship_cost"), F.max("ship_cost").alias("max_ship_cost"))
    )


# ---------------------------------------------------------------------------- page 6


def profit_totals(wh: Warehouse) -> DataFrame:
    """Distinct orders and total profit over the whole fact."""
    return wh.fact.agg(orders().alias("order_count"), money_sum("profit").alias("total_profit"))


def profit_by_subcategory(
    wh: Warehouse,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    category: str | None = None,
    state: str | None = None,
) -> DataFrame:
    """Distinct orders and profit per subcategory, most orders first."""
    fact = lines_of(wh, "place", _has("state_or_province", state), wh.lines_between(start, end))
    fact = lines_of(wh, "product", _has("product_category", category), fact)
    return (
        star(wh, ["product"], fact)
        .groupBy("product_subcategory")
        .agg(orders().alias("order_count"), money_sum("profit").alias("total_profit"))
        .orderBy(F.col("order_count").desc(), F.col("product_subcategory").asc_nulls_last())
    )


def profit_subtotal_sum(
    wh: Warehouse,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    category: str | None = None,
) -> DataFrame:
    """The per-subcategory order counts and profits added up: an order with lines in two
    subcategories counts twice. Two chained aggregates; a rollup would count it once."""
    per = profit_by_subcategory(wh, start, end, category)
    return per.agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("total_profit").cast("decimal(20,2)").alias("total_profit"),
    )


def customer_purchases(wh: Warehouse, name: str | None = None, postal_code: str | None = None) -> DataFrame:
    """Summed sales per product, order date and ship date for customers whose name
    contains ``name``, or for the place whose padded postal code equals ``postal_code``."""
    if (name is None) == (postal_code is None):
        raise ValueError("give exactly one of name and postal_code")
    if name is not None:
        df = star(wh, ["customer", "product"]).filter(contains_ci("customer_name", name))
    else:
        df = star(wh, ["place", "product"]).filter(F.col("postal_code") == F.lit(postal_code))
    return df.groupBy("product_name", "order_date", "ship_date").agg(money_sum("sales").alias("total_sales"))


# ---------------------------------------------------------------------------- page 8-9


def orders_to_date(wh: Warehouse, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Distinct orders with an order date in the range; an order spanning dates counts once."""
    return wh.lines_between(start, end).agg(orders().alias("order_count"))


def fact_listing(wh: Warehouse, cols: Sequence[str] | str | None = None) -> DataFrame:
    """The whole fact, or only the named columns, one row per line."""
    if cols is None:
        return wh.fact
    names = [cols] if isinstance(cols, str) else list(cols)
    return wh.fact.select(*names)


def daily_sales(
    wh: Warehouse,
    days: Sequence[dt.date | str] | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Sales per order day, ascending, for a list of days or a date range."""
    if days is not None:
        named = F.col("order_date").isin([F.lit(d).cast("date") for d in days])
        fact = wh.lines_between(min(map(str, days)), max(map(str, days))).filter(named) if days else wh.fact.limit(0)
    else:
        fact = wh.lines_between(start, end)
    return (
        fact
        .groupBy("order_date")
        .agg(money_sum("sales").alias("total_sales"))
        .orderBy("order_date")
    )


def daily_changes(wh: Warehouse, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Per order day in the range: its orders, all orders so far, its sales and profit, and
    their change from the previous day that has lines. An order counts from its first day.

    The windows run over one row per day, never over fact lines.
    """
    fact = wh.lines_between(start, end)
    zero = F.lit(0).cast("decimal(20,2)")
    days = fact.groupBy("order_date").agg(
        orders().alias("order_count"),
        F.coalesce(money_sum("sales"), zero).alias("total_sales"),
        F.coalesce(money_sum("profit"), zero).alias("total_profit"),
    )
    first = fact.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("order_date").alias("order_date"))
    begun = first.groupBy("order_date").agg(F.count(F.lit(1)).alias("_begun"))
    in_order = Window.orderBy("order_date")
    so_far = F.sum(F.coalesce("_begun", F.lit(0))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))

    def change(column: str):
        return (F.col(column) - F.lag(column).over(in_order)).cast("decimal(20,2)")

    return days.join(begun, "order_date", "left").select(
        "order_date",
        "order_count",
        so_far.cast("bigint").alias("orders_to_date"),
        "total_sales",
        "total_profit",
        change("total_sales").alias("sales_change"),
        change("total_profit").alias("profit_change"),
    ).orderBy("order_date")


# ---------------------------------------------------------------------------- page 10


def average_order_value(wh: Warehouse, day: dt.date | str) -> DataFrame:
    """Sales, distinct orders and sales per order on one order day (always one row)."""
    return (
        wh.lines_between(day, day)
        .agg(money_sum("sales").alias("total_sales"), orders().alias("order_count"))
        .withColumn("avg_order_value", F.try_divide(F.col("total_sales").cast("double"), F.col("order_count")))
    )


def lines_by_category(wh: Warehouse, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Lines per category within an order date range."""
    return (
        member_totals(wh, ["product"], {"_n": lines()}, wh.lines_between(start, end))
        .groupBy("product_category")
        .agg(F.sum("_n").cast("bigint").alias("line_count"))
    )


# ------------------------------------------------------------------- cross-checks


def customer_lookup(wh: Warehouse, name: str) -> DataFrame:
    """Sales per customer member whose whole trimmed name equals ``name`` (any case)."""
    keys = ["customer_key", "customer_name", "customer_segment"]
    return (
        star(wh, ["customer"])
        .filter(equals_ci("customer_name", name))
        .groupBy(*keys)
        .agg(money_sum("sales").alias("total_sales"))
        .orderBy(F.col("total_sales").desc(), F.col("customer_key").asc(), F.col("customer_segment").asc_nulls_last())
    )


_DIMENSION_FIELDS = {
    "order_priority": "priority",
    "customer_segment": "customer",
    "product_category": "product",
    "product_subcategory": "product",
    "state_or_province": "place",
}


def dimension_check(wh: Warehouse, by: str) -> DataFrame:
    """Unrounded mean discount and ship cost, summed profit and sales per label of one
    field, NULL kept as a group, sorted by the label."""
    return (
        stored_totals(wh, _DIMENSION_FIELDS[by])
        .groupBy(F.col(by).alias("key"))
        .agg(
            F.try_divide(F.sum("discount").cast("double"), F.sum("discount_n")).alias("avg_discount"),
            F.try_divide(F.sum("ship_cost").cast("double"), F.sum("ship_cost_n")).alias("avg_ship_cost"),
            money_sum("profit").alias("total_profit"),
            money_sum("sales").alias("total_sales"),
        )
        .orderBy(F.col("key").asc_nulls_last())
    )


def orders_by_subcategory(wh: Warehouse) -> DataFrame:
    """Distinct orders per subcategory, labels descending."""
    return (
        star(wh, ["product"])
        .groupBy("product_subcategory")
        .agg(orders().alias("order_count"))
        .orderBy(F.col("product_subcategory").desc_nulls_last())
    )


def largest_sales(wh: Warehouse, category: str = "Technology", n: int = 100) -> DataFrame:
    """The n largest line sales in one category (whole label), equal values kept."""
    return (
        star(wh, ["product"])
        .filter(equals_ci("product_category", category))
        .select("sales")
        .orderBy(F.col("sales").desc())
        .limit(n)
    )


def order_counts_approx(wh: Warehouse, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct orders per subcategory from theta sketches, in one pass.

    A sketch keeps 2^``sketch_bits`` values: it is exact up to that many orders and has a standard
    error of about 1% beyond.
    """
    sketches = star(wh, ["product"]).groupBy("product_subcategory").agg(F.theta_sketch_agg("order_id", sketch_bits).alias("_orders"))
    return sketches.select("product_subcategory", F.theta_sketch_estimate("_orders").cast("bigint").alias("approx_order_count"))


# --------------------------------------------------------------------- check SQL
_P = PAGE_FILTERS


def _has_sql(col: str, text: str) -> str:
    return f"contains(lower({col}), lower('{text}'))"


_MEASURES_SQL = (
    "count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count, "
    "sum(sales) AS total_sales, sum(profit) AS total_profit"
)
OVERVIEW_SQL = WAREHOUSE_SQL + f"SELECT {_MEASURES_SQL} FROM star"
OVERVIEW_FURNITURE_SQL = WAREHOUSE_SQL + f"SELECT {_MEASURES_SQL} FROM star WHERE {_has_sql('product_category', _P['category'])}"
OVERVIEW_BY_TECHNOLOGY_SUBCATEGORY_SQL = WAREHOUSE_SQL + f"""
SELECT product_subcategory, {_MEASURES_SQL} FROM star
WHERE {_has_sql('product_category', _P['subcategory_category'])} GROUP BY product_subcategory
"""


def _sales_by_region_sql(state: str) -> str:
    return WAREHOUSE_SQL + f"""
SELECT region, sum(sales) AS total_sales, sum(profit) AS total_profit FROM star
WHERE {_has_sql('state_or_province', state)} GROUP BY region
"""


SALES_BY_REGION_OF_STATE_SQL = _sales_by_region_sql(_P["state"])
SALES_BY_REGION_OF_OTHER_STATE_SQL = _sales_by_region_sql(_P["other_state"])


def _totals_sql(where: str) -> str:
    return WAREHOUSE_SQL + f"SELECT sum(sales) AS total_sales, sum(profit) AS total_profit FROM star WHERE {where}"


SALES_TOTALS_SQL = _totals_sql("TRUE")
SALES_TOTALS_OF_STATE_SQL = _totals_sql(_has_sql("state_or_province", _P["state"]))
SALES_TOTALS_OF_OTHER_STATE_SQL = _totals_sql(_has_sql("state_or_province", _P["other_state"]))
SALES_TOTALS_OF_CATEGORY_SQL = _totals_sql(_has_sql("product_category", _P["category"]))
SALES_TOTALS_OF_PRIORITY_SQL = _totals_sql(_has_sql("order_priority", _P["priority"]))

_CITY_GROUPS = "city, product_category, product_subcategory, order_priority"
LINES_BY_CITY_PREFIX_SQL = WAREHOUSE_SQL + f"""
SELECT {_CITY_GROUPS}, count(order_id) AS line_count FROM star
WHERE {_has_sql('product_category', _P['category'])} AND starts_with(lower(city), lower('{_P['city_prefix']}'))
GROUP BY {_CITY_GROUPS}
"""
LINES_BY_CITY_OFFICE_SUPPLIES_SQL = WAREHOUSE_SQL + f"""
SELECT {_CITY_GROUPS}, count(order_id) AS line_count FROM star
WHERE {_has_sql('product_category', 'Office Supplies')} AND {_has_sql('state_or_province', _P['other_state'])}
  AND {_has_sql('city', _P['city'])}
GROUP BY {_CITY_GROUPS}
"""
DELIVERY_LISTING_SQL = WAREHOUSE_SQL + f"""
SELECT state_or_province, manager_name, order_date FROM star WHERE {_has_sql('state_or_province', _P['other_state'])}
"""
SHIP_COST_RANGE_SQL = WAREHOUSE_SQL + f"""
SELECT state_or_province, order_date, order_priority, min(ship_cost) AS min_ship_cost, max(ship_cost) AS max_ship_cost
FROM star
WHERE {_has_sql('manager_name', _P['manager'])} AND order_date BETWEEN DATE '{_P['year_start']}' AND DATE '{_P['january_end']}'
  AND {_has_sql('order_priority', _P['low_priority'])}
GROUP BY state_or_province, order_date, order_priority
"""
PROFIT_TOTALS_SQL = WAREHOUSE_SQL + "SELECT count(DISTINCT order_id) AS order_count, sum(profit) AS total_profit FROM fact"


def _profit_by_subcategory_sql(where: str) -> str:
    return WAREHOUSE_SQL + f"""
SELECT product_subcategory, count(DISTINCT order_id) AS order_count, sum(profit) AS total_profit
FROM star WHERE {where} GROUP BY product_subcategory ORDER BY order_count DESC, product_subcategory NULLS LAST
"""


PROFIT_BY_SUBCATEGORY_SQL = _profit_by_subcategory_sql("TRUE")
PROFIT_BY_OFFICE_SUPPLIES_SUBCATEGORY_IN_WINDOW_SQL = _profit_by_subcategory_sql(
    f"order_date BETWEEN DATE '{_P['window_start']}' AND DATE '{_P['window_end']}' "
    f"AND {_has_sql('product_category', 'Office Supplies')}"
)
PROFIT_BY_SUBCATEGORY_OF_STATE_SQL = _profit_by_subcategory_sql(_has_sql("state_or_province", _P["state"]))
PROFIT_SUBTOTAL_SUM_SQL = WAREHOUSE_SQL + f"""
SELECT CAST(sum(order_count) AS BIGINT) AS order_count, sum(total_profit) AS total_profit FROM (
  SELECT product_subcategory, count(DISTINCT order_id) AS order_count, sum(profit) AS total_profit FROM star
  WHERE order_date BETWEEN DATE '{_P['month_start']}' AND DATE '{_P['month_end']}'
    AND {_has_sql('product_category', _P['category'])}
  GROUP BY product_subcategory)
"""
CUSTOMER_PURCHASES_BY_NAME_SQL = WAREHOUSE_SQL + f"""
SELECT product_name, order_date, ship_date, sum(sales) AS total_sales FROM star
WHERE {_has_sql('customer_name', _P['customer_text'])} GROUP BY product_name, order_date, ship_date
"""
CUSTOMER_PURCHASES_BY_POSTAL_CODE_SQL = WAREHOUSE_SQL + f"""
SELECT product_name, order_date, ship_date, sum(sales) AS total_sales FROM star
WHERE postal_code = '{_P['postal_code']}' GROUP BY product_name, order_date, ship_date
"""


def _orders_to_date_sql(end: str) -> str:
    return WAREHOUSE_SQL + (
        f"SELECT count(DISTINCT order_id) AS order_count FROM fact "
        f"WHERE order_date BETWEEN DATE '{_P['year_start']}' AND DATE '{end}'"
    )


ORDERS_TO_MARCH_FIRST_SQL = _orders_to_date_sql(_P["cutoff"])
ORDERS_IN_JANUARY_SQL = _orders_to_date_sql(_P["january_end"])
ORDER_DATES_SQL = WAREHOUSE_SQL + "SELECT order_date FROM fact"
DAILY_SALES_IN_RANGE_SQL = WAREHOUSE_SQL + f"""
SELECT order_date, sum(sales) AS total_sales FROM fact
WHERE order_date BETWEEN DATE '{_P['year_start']}' AND DATE '{_P['february_first']}' GROUP BY order_date ORDER BY order_date
"""
DAILY_SALES_ON_DAYS_SQL = WAREHOUSE_SQL + f"""
SELECT order_date, sum(sales) AS total_sales FROM fact
WHERE order_date IN ({", ".join(f"DATE '{d}'" for d in _P['days'])}) GROUP BY order_date ORDER BY order_date
"""


def _average_order_value_sql(day: str) -> str:
    return WAREHOUSE_SQL + f"""
SELECT sum(sales) AS total_sales, count(DISTINCT order_id) AS order_count,
       CAST(sum(sales) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_order_value
FROM fact WHERE order_date = DATE '{day}'
"""


AVERAGE_ORDER_VALUE_ON_DAY_SQL = _average_order_value_sql(_P["day"])
AVERAGE_ORDER_VALUE_ON_OTHER_DAY_SQL = _average_order_value_sql(_P["other_day"])
LINES_BY_CATEGORY_IN_MAY_SQL = WAREHOUSE_SQL + f"""
SELECT product_category, count(order_id) AS line_count FROM star
WHERE order_date BETWEEN DATE '{_P['may_start']}' AND DATE '{_P['may_end']}' GROUP BY product_category
"""
CUSTOMER_LOOKUP_SQL = WAREHOUSE_SQL + f"""
SELECT customer_key, customer_name, customer_segment, sum(sales) AS total_sales FROM star
WHERE lower(trim(customer_name)) = lower(trim('{_P['customer_name']}'))
GROUP BY customer_key, customer_name, customer_segment
ORDER BY total_sales DESC, customer_key, customer_segment NULLS LAST
"""


def _dimension_check_sql(by: str) -> str:
    return WAREHOUSE_SQL + f"""
SELECT {by} AS key, CAST(sum(discount) AS DOUBLE) / count(discount) AS avg_discount,
       CAST(sum(ship_cost) AS DOUBLE) / count(ship_cost) AS avg_ship_cost,
       sum(profit) AS total_profit, sum(sales) AS total_sales
FROM star GROUP BY {by} ORDER BY key NULLS LAST
"""


DIMENSION_CHECK_BY_PRIORITY_SQL = _dimension_check_sql("order_priority")
DIMENSION_CHECK_BY_SEGMENT_SQL = _dimension_check_sql("customer_segment")
DIMENSION_CHECK_BY_CATEGORY_SQL = _dimension_check_sql("product_category")
DIMENSION_CHECK_BY_SUBCATEGORY_SQL = _dimension_check_sql("product_subcategory")
DIMENSION_CHECK_BY_STATE_SQL = _dimension_check_sql("state_or_province")
ORDERS_BY_SUBCATEGORY_SQL = WAREHOUSE_SQL + """
SELECT product_subcategory, count(DISTINCT order_id) AS order_count FROM star
GROUP BY product_subcategory ORDER BY product_subcategory DESC NULLS LAST
"""
LARGEST_TECHNOLOGY_SALES_SQL = WAREHOUSE_SQL + f"""
SELECT sales FROM star WHERE lower(trim(product_category)) = lower('{_P['largest_category']}')
ORDER BY sales DESC LIMIT 100
"""
DAILY_CHANGES_SQL = WAREHOUSE_SQL + """
, firsts AS (SELECT order_id, min(order_date) AS d FROM fact WHERE order_id IS NOT NULL GROUP BY order_id),
days AS (
  SELECT order_date, count(DISTINCT order_id) AS order_count, coalesce(sum(sales), 0) AS s, coalesce(sum(profit), 0) AS p
  FROM fact GROUP BY order_date
)
SELECT order_date, order_count, (SELECT count(*) FROM firsts WHERE firsts.d <= days.order_date) AS orders_to_date,
       CAST(s AS DECIMAL(20,2)) AS total_sales, CAST(p AS DECIMAL(20,2)) AS total_profit,
       CAST(s - lag(s) OVER (ORDER BY order_date) AS DECIMAL(20,2)) AS sales_change,
       CAST(p - lag(p) OVER (ORDER BY order_date) AS DECIMAL(20,2)) AS profit_change
FROM days ORDER BY order_date
"""
