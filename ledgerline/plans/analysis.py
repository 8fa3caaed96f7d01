"""Analyses of the warehouse: correlation, saved summaries, distributions, trends,
significance tests, and the job that runs them all and exports the saved reports.

Labels that are NULL are left out of the summaries, distributions and tests (a pandas
group-by drops them); the dashboard cross-checks keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.labels import fold
from ledgerline.functions.numeric import rounded_mean
from ledgerline.operators import cleaning, stats
from ledgerline.operators.quantiles import exact_quantiles
from ledgerline.plans.star import money_sum, star, stored_totals
from ledgerline.plans.questions import rounded_mean_sql
from ledgerline.plans.warehouse import DIMENSION_TABLES, WAREHOUSE_SQL, Warehouse
from ledgerline.schemas import MEASURES
from ledgerline.session import run_concurrently
from ledgerline.sources.sinks import export_report, read_report

# ------------------------------------------------------------------------ correlation


def correlation_matrix(wh: Warehouse) -> DataFrame:
    """Pearson correlations among the six measures of all fact lines, as 36 pairs."""
    return stats.correlation_matrix(wh.fact, MEASURES).select("col_a", "col_b", "corr")


def top_correlations(wh: Warehouse, n: int = 3, mirrored: bool = False) -> DataFrame:
    """The n most positive off-diagonal pairs, listed by coefficient ascending."""
    return stats.ranked_pairs(stats.correlation_matrix(wh.fact, MEASURES), n, mirrored, highest=True)


def bottom_correlations(wh: Warehouse, n: int = 3, mirrored: bool = False) -> DataFrame:
    """The n most negative off-diagonal pairs, listed by coefficient ascending."""
    return stats.ranked_pairs(stats.correlation_matrix(wh.fact, MEASURES), n, mirrored, highest=False)


# ---------------------------------------------------------------------------- summaries


def top_customers(wh: Warehouse, n: int = 10) -> DataFrame:
    """The n customer names with the most sales; namesakes with different keys merge."""
    return (
        stored_totals(wh, "customer")
        .where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(money_sum("sales").alias("total_sales"))
        .orderBy(F.col("total_sales").desc(), F.col("customer_name").asc())
        .limit(n)
    )


_SUMMARY_GROUPS = {
    "order_priority": "priority",
    "customer_segment": "customer",
    "product_category": "product",
    "product_subcategory": "product",
    "state_or_province": "place",
}


def summarize(wh: Warehouse, by: str) -> DataFrame:
    """Per non-NULL label of ``by``: mean delivery days, discount and ship cost, total
    profit and sales; each figure exactly rounded half away from zero to cents."""
    per_member = stored_totals(wh, _SUMMARY_GROUPS[by])
    if by == "product_category":
        per_member = _shown_categories(wh, per_member)
    return (
        per_member.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            rounded_mean(F.sum("delivery_days"), F.sum("delivery_days_n"), 0).alias("avg_delivery_days"),
            rounded_mean(F.sum("discount"), F.sum("discount_n"), 2).alias("avg_discount"),
            money_sum("profit").alias("total_profit"),
            money_sum("sales").alias("total_sales"),
            rounded_mean(F.sum("ship_cost"), F.sum("ship_cost_n"), 2).alias("avg_ship_cost"),
        )
        .orderBy(by)
    )


# ------------------------------------------------------------------------ distributions


def _category_sales(wh: Warehouse) -> DataFrame:
    """Sales per line with the category's display label; lines without a category are left out."""
    products = _shown_categories(wh, wh.table("dim_product").select("product_id", "product_category"))
    return wh.fact.join(products, "product_id").select("product_category", "sales")


def _shown_categories(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Rows with a category, under the one spelling that stands for all of its spellings."""
    labels = wh.store.read("category_labels").where("folded is not null")
    joined = rows.join(labels, fold("product_category") == F.col("folded"))
    return joined.withColumn("product_category", F.col("label")).drop("folded", "label")


def sales_distribution(wh: Warehouse) -> DataFrame:
    """Box-plot figures of line sales per category: interpolated quartiles, whiskers at
    the furthest values within 1.5 IQR, and the outlier count. Lines without sales count as
    lines only, and a category that has no others keeps its row with NULL figures."""
    g = ["product_category"]
    sales = _category_sales(wh)
    quartiles = exact_quantiles(sales, g, "sales", [0.25, 0.5, 0.75]).toDF(*g, "_n", "q1", "median", "q3")
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    v, low, high = F.col("sales").cast("double"), F.col("q1") - reach, F.col("q3") + reach
    return (
        sales.join(quartiles, g, "left")
        .groupBy(*g, "q1", "median", "q3")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.min(F.when(v >= low, v)).alias("lower_whisker"),
            F.max(F.when(v <= high, v)).alias("upper_whisker"),
            F.count_if((v < low) | (v > high)).alias("outlier_count"),
        )
        .select(*g, "line_count", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count")
        .orderBy(*g)
    )


def sales_distribution_approx(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Approximate sales quartiles per category from a quantile sketch, with exact line
    counts; each quartile is a sales value whose rank is within 1/accuracy of the
    count of the exact rank."""
    return (
        _category_sales(wh)
        .groupBy("product_category")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.percentile_approx("sales", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        )
        .select(
            "product_category",
            "line_count",
            F.col("_q")[0].cast("decimal(10,2)").alias("q1"),
            F.col("_q")[1].cast("decimal(10,2)").alias("median"),
            F.col("_q")[2].cast("decimal(10,2)").alias("q3"),
        )
        .orderBy("product_category")
    )


# ------------------------------------------------------------------------------ trends


def lines_by_subcategory(wh: Warehouse) -> DataFrame:
    """Lines per subcategory (the offered-products chart)."""
    return (
        stored_totals(wh, "product")
        .where(F.col("product_subcategory").isNotNull())
        .groupBy("product_subcategory")
        .agg(F.sum("order_lines").cast("bigint").alias("line_count"))
        .orderBy("product_subcategory")
    )


def monthly_order_trend(wh: Warehouse) -> DataFrame:
    """Lines per year and month, in time order; empty months are absent."""
    return (
        wh.fact.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("line_count"))
        .orderBy("month_start")
    )


def monthly_returns(wh: Warehouse) -> DataFrame:
    """Lines and returned lines per month number, years merged."""
    return (
        wh.fact.where(F.col("order_date").isNotNull())
        .groupBy(F.month("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("is_returned").cast("bigint").alias("returned_lines"))
        .orderBy("month")
    )


def _state_months(wh: Warehouse) -> DataFrame:
    return (
        star(wh, ["place"])
        .where(F.col("state_or_province").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("state_or_province", F.trunc("order_date", "month").alias("month_start"))
        .agg(money_sum("sales").alias("monthly_sales"))
    )


def cumulative_state_sales(wh: Warehouse) -> DataFrame:
    """Monthly sales per state with a running total over the state's months."""
    monthly = _state_months(wh)
    running = stats.running_total(monthly, "state_or_province", "month_start", "monthly_sales", "cumulative_sales")
    return running.select(
        "state_or_province", "month_start", "monthly_sales", F.col("cumulative_sales").cast("decimal(20,2)")
    ).orderBy("state_or_province", "month_start")


def state_sales_race(wh: Warehouse, n: int = 10) -> DataFrame:
    """For each month with fact lines, the top n states by sales so far.

    Each state gets one row per month from its first sale on (a generated month series,
    not a join of all months with all states), so an idle state carries its total
    forward and is absent before its first sale. Ranking is per month.
    """
    monthly = _state_months(wh)
    months = wh.fact.where(F.col("order_date").isNotNull()).select(
        F.trunc("order_date", "month").alias("month_start")
    ).distinct()
    last = months.agg(F.max("month_start")).scalar()
    series = (
        monthly.groupBy("state_or_province")
        .agg(F.min("month_start").alias("_first"))
        .select(
            "state_or_province",
            F.explode(F.sequence(F.col("_first"), last, F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
        )
        .join(months, "month_start", "left_semi")
    )
    filled = series.join(monthly, ["state_or_province", "month_start"], "left").withColumn(
        "monthly_sales", F.coalesce(F.col("monthly_sales"), F.lit(0).cast("decimal(20,2)"))
    )
    to_date = stats.running_total(filled, "state_or_province", "month_start", "monthly_sales", "sales_to_date")
    order = Window.partitionBy("month_start").orderBy(F.col("sales_to_date").desc(), F.col("state_or_province").asc())
    return (
        to_date.withColumn("position", F.row_number().over(order).cast("int"))
        .filter(F.col("position") <= n)
        .select("month_start", "position", "state_or_province", F.col("sales_to_date").cast("decimal(20,2)"))
        .orderBy("month_start", "position")
    )


# ------------------------------------------------------------------------------- tests


def _region_sales(wh: Warehouse) -> DataFrame:
    return star(wh, ["place"]).select("region", "sales")


def anova(wh: Warehouse, alpha: float = 0.05) -> DataFrame:
    """One-way ANOVA of line sales across place regions."""
    return stats.anova(_region_sales(wh), "sales", "region", alpha)


def pairwise_ttest(wh: Warehouse, pairs=None, alpha: float = 0.05) -> DataFrame:
    """Pooled-variance t-tests of line sales between pairs of place regions."""
    return stats.pairwise_ttest(_region_sales(wh), "sales", "region", pairs, alpha)


# ------------------------------------------------------------------------ the whole job

SAVED_REPORTS = {
    "top_correlations": lambda wh: top_correlations(wh),
    "bottom_correlations": lambda wh: bottom_correlations(wh),
    "top_customers": lambda wh: top_customers(wh),
    "summary_by_priority": lambda wh: summarize(wh, "order_priority"),
    "summary_by_segment": lambda wh: summarize(wh, "customer_segment"),
    "summary_by_category": lambda wh: summarize(wh, "product_category"),
    "summary_by_subcategory": lambda wh: summarize(wh, "product_subcategory"),
    "summary_by_state": lambda wh: summarize(wh, "state_or_province"),
}

CHART_DATA = {
    "correlation_heatmap": correlation_matrix,
    "sales_distribution": sales_distribution,
    "lines_by_subcategory": lines_by_subcategory,
    "monthly_order_trend": monthly_order_trend,
    "monthly_returns": monthly_returns,
    "state_sales_race": state_sales_race,
}


def analysis_reports(wh: Warehouse, out: str) -> DataFrame:
    """Profile and audit every table, fill missing measures with medians, write the
    chart data, and export the eight saved reports under the new folder ``out``.

    Returns one row per exported report with the row count read back from its file.
    The warehouse tables are not changed: the filled measures go to ``out``.
    """
    spark = wh.spark
    tables = {name: wh.table(name) for name in DIMENSION_TABLES + ["fact_sales"]}
    profiles = [cleaning.profile_table(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    audits = [cleaning.null_audit(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    actions = {
        "profiles": lambda: _union(profiles).coalesce(1).write.mode("errorifexists").parquet(f"{out}/profiles"),
        "null_audits": lambda: _union(audits).coalesce(1).write.mode("errorifexists").parquet(f"{out}/null_audits"),
        "previews": lambda: _union(
            [
                cleaning.preview(df).select(F.lit(name).alias("table_name"), F.to_json(F.struct("*")).alias("row"))
                for name, df in tables.items()
            ]
        )
        .coalesce(1)
        .write.mode("errorifexists")
        .parquet(f"{out}/previews"),
        "fact_imputed": lambda: cleaning.impute_median(wh.fact, list(MEASURES))
        .write.mode("errorifexists")
        .parquet(f"{out}/fact_imputed"),
    }
    for name, fn in CHART_DATA.items():
        actions[f"chart_{name}"] = lambda fn=fn, name=name: fn(wh).write.mode("errorifexists").parquet(
            f"{out}/charts/{name}"
        )
    for name, fn in SAVED_REPORTS.items():
        actions[f"report_{name}"] = lambda fn=fn, name=name: export_report(fn(wh), f"{out}/reports/{name}")
    run_concurrently(actions)
    counts = [
        read_report(spark, f"{out}/reports/{name}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("report"), "row_count")
        for name in SAVED_REPORTS
    ]
    return _union(counts)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --------------------------------------------------------------------- check SQL


def _pairs_sql() -> str:
    """Each unordered pair is computed once and mirrored, so both orders hold the same
    value."""
    rows = []
    for i, a in enumerate(MEASURES):
        for j, b in enumerate(MEASURES):
            if j < i:
                continue
            rows.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, {i} AS ia, {j} AS ib, "
                f"CASE WHEN regr_count(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) >= 2 "
                f"AND var_pop(CAST({a} AS DOUBLE)) FILTER (WHERE {b} IS NOT NULL) > 0 "
                f"AND var_pop(CAST({b} AS DOUBLE)) FILTER (WHERE {a} IS NOT NULL) > 0 "
                f"THEN greatest(-1.0, least(1.0, corr(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)))) END AS corr FROM fact"
            )
    upper = " UNION ALL ".join(rows)
    return (
        WAREHOUSE_SQL
        + ", upper_pairs AS MATERIALIZED ("
        + upper
        + "), pairs AS (SELECT * FROM upper_pairs UNION ALL "
        + "SELECT col_b, col_a, ib, ia, corr FROM upper_pairs WHERE ia < ib)\n"
    )


MEASURE_PAIRS_SQL = _pairs_sql()
CORRELATION_MATRIX_SQL = MEASURE_PAIRS_SQL + "SELECT col_a, col_b, corr FROM pairs ORDER BY ia, ib"
TOP_CORRELATIONS_SQL = MEASURE_PAIRS_SQL + """
SELECT col_a, col_b, corr FROM (
  SELECT * FROM pairs WHERE ia < ib AND corr IS NOT NULL ORDER BY corr DESC, ia, ib LIMIT 3
) ORDER BY corr, ia, ib
"""
TOP_CORRELATIONS_BOTH_ORDERS_SQL = MEASURE_PAIRS_SQL + """
SELECT col_a, col_b, corr FROM (
  SELECT * FROM pairs WHERE ia <> ib AND corr IS NOT NULL ORDER BY corr DESC, ia, ib LIMIT 3
) ORDER BY corr, ia, ib
"""
BOTTOM_CORRELATIONS_SQL = MEASURE_PAIRS_SQL + """
SELECT col_a, col_b, corr FROM (
  SELECT * FROM pairs WHERE ia < ib AND corr IS NOT NULL ORDER BY corr ASC, ia, ib LIMIT 3
) ORDER BY corr, ia, ib
"""
TOP_CUSTOMER_NAMES_SQL = WAREHOUSE_SQL + """
SELECT customer_name, sum(sales) AS total_sales FROM star WHERE customer_name IS NOT NULL
GROUP BY customer_name ORDER BY total_sales DESC, customer_name LIMIT 10
"""


# The star with one spelling per category, the first of all staged lines.
SHOWN_CATEGORIES_SQL = WAREHOUSE_SQL + """
, shown AS (
  SELECT star.* REPLACE (label AS product_category)
  FROM star LEFT JOIN (
    SELECT lower(trim(product_category)) AS folded, min(trim(product_category)) AS label FROM order_lines GROUP BY 1
  ) ON lower(trim(product_category)) = folded
)
"""


def _summary_sql(by: str) -> str:
    return SHOWN_CATEGORIES_SQL + f"""
SELECT {by},
       {rounded_mean_sql('(ship_date - order_date)', 0)} AS avg_delivery_days,
       {rounded_mean_sql('discount', 2)} AS avg_discount,
       sum(profit) AS total_profit, sum(sales) AS total_sales,
       {rounded_mean_sql('ship_cost', 2)} AS avg_ship_cost
FROM shown WHERE {by} IS NOT NULL GROUP BY {by} ORDER BY {by}
"""


SUMMARY_BY_PRIORITY_SQL = _summary_sql("order_priority")
SUMMARY_BY_SEGMENT_SQL = _summary_sql("customer_segment")
SUMMARY_BY_CATEGORY_SQL = _summary_sql("product_category")
SUMMARY_BY_SUBCATEGORY_SQL = _summary_sql("product_subcategory")
SUMMARY_BY_STATE_SQL = _summary_sql("state_or_province")
SALES_BOX_PLOT_BY_CATEGORY_SQL = SHOWN_CATEGORIES_SQL + """
, q AS (
  SELECT product_category, count(*) AS line_count,
         quantile_cont(CAST(sales AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(sales AS DOUBLE), 0.5) AS median,
         quantile_cont(CAST(sales AS DOUBLE), 0.75) AS q3
  FROM shown WHERE product_category IS NOT NULL GROUP BY product_category
)
SELECT q.product_category, q.line_count, q.q1, q.median, q.q3,
       min(CAST(s.sales AS DOUBLE)) FILTER (WHERE CAST(s.sales AS DOUBLE) >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(CAST(s.sales AS DOUBLE)) FILTER (WHERE CAST(s.sales AS DOUBLE) <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE CAST(s.sales AS DOUBLE) < q.q1 - 1.5 * (q.q3 - q.q1)
                          OR CAST(s.sales AS DOUBLE) > q.q3 + 1.5 * (q.q3 - q.q1)) AS outlier_count
FROM q JOIN shown s ON s.product_category = q.product_category
GROUP BY q.product_category, q.line_count, q.q1, q.median, q.q3
ORDER BY q.product_category
"""
LINES_BY_SUBCATEGORY_SQL = WAREHOUSE_SQL + """
SELECT product_subcategory, count(order_id) AS line_count FROM star WHERE product_subcategory IS NOT NULL
GROUP BY product_subcategory ORDER BY product_subcategory
"""
MONTHLY_LINE_TREND_SQL = WAREHOUSE_SQL + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, count(*) AS line_count
FROM fact WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""
MONTHLY_RETURNS_SQL = WAREHOUSE_SQL + """
SELECT month(order_date) AS month, count(*) AS line_count, CAST(sum(is_returned) AS BIGINT) AS returned_lines
FROM fact WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""
_STATE_MONTHS_SQL = """
, sm AS (
  SELECT state_or_province, CAST(date_trunc('month', order_date) AS DATE) AS month_start, sum(sales) AS monthly_sales
  FROM star WHERE state_or_province IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
)
"""
CUMULATIVE_STATE_SALES_SQL = WAREHOUSE_SQL + _STATE_MONTHS_SQL + """
SELECT state_or_province, month_start, monthly_sales,
       sum(monthly_sales) OVER (PARTITION BY state_or_province ORDER BY month_start
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_sales
FROM sm ORDER BY state_or_province, month_start
"""
STATE_SALES_RACE_SQL = WAREHOUSE_SQL + _STATE_MONTHS_SQL + """
, months AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS month_start FROM fact
             WHERE order_date IS NOT NULL),
totals AS (
  SELECT m.month_start, s.state_or_province, sum(s.monthly_sales) AS sales_to_date
  FROM months m JOIN sm s ON s.month_start <= m.month_start
  GROUP BY m.month_start, s.state_or_province
)
SELECT month_start, position, state_or_province, sales_to_date FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month_start ORDER BY sales_to_date DESC, state_or_province)
              AS INTEGER) AS position
  FROM totals
) WHERE position <= 10 ORDER BY month_start, position
"""
