"""The full warehouse load: eight dimensions, the order-line fact and the rejects.

Labels are matched on their folded form (trimmed, lower-cased) and stored in the trimmed
spelling that sorts first. Member ids are dense and follow the sort order of the stored
natural key (NULLs last), so a reload of the same input gives the same ids.

Scale notes: every dimension is a grouped aggregate of the staged lines (map-side
partial aggregation, so a customer holding a large share of all lines costs one row per
task). Dimensions are written before the fact and read back, so the fact's lookups join
fixed ids. The planner broadcasts a dimension only when its measured size is under the
broadcast threshold; larger ones use a shuffle join, and AQE splits skewed partitions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.labels import display, fold
from ledgerline.functions.parsing import pad_postal_code
from ledgerline.operators.joins import stored
from ledgerline.operators.keys import canonical_members, surrogate_keys
from ledgerline.plans.member_totals import add_member_totals
from ledgerline.schemas import (
    DIMENSION_TABLES,
    FACT_COLUMNS,
    MANAGER_SCHEMA,
    ORDER_LINE_SCHEMA,
    RETURN_SCHEMA,
)
from ledgerline.session import run_concurrently
from ledgerline.sources.store import BASE_BATCH, BASE_DELIVERY, WarehouseStore, month_number, register_catalog

DEFAULT_CALENDAR = (dt.date(2015, 1, 1), dt.date(2015, 12, 31))


# ----------------------------------------------------------------------------- staging


def conform(df: DataFrame, schema) -> DataFrame:
    """Project ``df`` onto a declared schema by name, casting each column."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stage_inputs(order_lines: DataFrame, returns: DataFrame, managers: DataFrame):
    """The three inputs under their fixed staging schemas."""
    return (
        conform(order_lines, ORDER_LINE_SCHEMA),
        conform(returns, RETURN_SCHEMA),
        conform(managers, MANAGER_SCHEMA),
    )


# -------------------------------------------------------------------------- dimensions


# The staged columns that describe the members of each dimension.
SPELLED = {
    "order_priority": ["order_priority"],
    "ship_mode": ["ship_mode"],
    "product": ["product_category", "product_sub_category", "product_container", "product_name", "product_base_margin"],
    "customer": ["customer_id", "customer_name", "customer_segment"],
    "place": ["country", "region", "state_or_province", "city", "postal_code"],
}


def spellings(staged: DataFrame) -> dict[str, DataFrame]:
    """Per dimension, each way in which lines describe a member, once and as it stands.

    The dimensions and the fact's lookups are built from these. They take one hash lookup per line,
    while the smallest text of a group takes a sort of its rows, and no label is folded line by line.
    """
    once = lambda name: stored(staged.select(*SPELLED[name]).distinct(), f"spellings-{name}")
    return run_concurrently({name: (lambda n=name: once(n)) for name in SPELLED})


def _labels(staged: DataFrame, columns: dict[str, str | Column], exact: dict[str, Column] | None = None):
    """Group by the folded form of each label (and any exact columns) and show each
    label in its first trimmed spelling."""
    exact = exact or {}
    keys = [fold(src).alias(f"_f_{name}") for name, src in columns.items()]
    keys += [c.alias(name) for name, c in exact.items()]
    aggs = [display(src).alias(name) for name, src in columns.items()]
    grouped = staged.groupBy(*keys).agg(*aggs)
    return grouped.select(*columns.keys(), *exact.keys())


def dim_order_priority(staged: DataFrame) -> DataFrame:
    """One member per order priority label, NULL included."""
    members = _labels(staged, {"order_priority": "order_priority"})
    return surrogate_keys(members, ["order_priority"], "order_priority_id").select(
        "order_priority_id", "order_priority"
    )


def dim_ship_mode(staged: DataFrame) -> DataFrame:
    """One member per ship mode label, NULL included."""
    members = _labels(staged, {"ship_mode": "ship_mode"})
    return surrogate_keys(members, ["ship_mode"], "ship_mode_id").select("ship_mode_id", "ship_mode")


PRODUCT_TEXT = ["product_category", "product_subcategory", "product_container", "product_name"]


def dim_product(staged: DataFrame) -> DataFrame:
    """One member per product description, margin included (two margins, two rows)."""
    members = _labels(
        staged,
        {
            "product_category": "product_category",
            "product_subcategory": "product_sub_category",
            "product_container": "product_container",
            "product_name": "product_name",
        },
        exact={"product_base_margin": F.col("product_base_margin")},
    )
    order = PRODUCT_TEXT + ["product_base_margin"]
    return surrogate_keys(members, order, "product_id").select("product_id", *order)


def dim_customer(staged: DataFrame) -> DataFrame:
    """One member per (customer key, name, segment); a key in two segments gives two."""
    members = _labels(
        staged,
        {"customer_name": "customer_name", "customer_segment": "customer_segment"},
        exact={"customer_key": F.col("customer_id")},
    )
    order = ["customer_key", "customer_name", "customer_segment"]
    return surrogate_keys(members, order, "customer_id").select("customer_id", *order)


PLACE_COLUMNS = ["country", "region", "state_or_province", "city", "postal_code"]


def dim_region(staged: DataFrame) -> DataFrame:
    """One member per postal place; the postal code is stored as zero-padded text."""
    members = _labels(
        staged,
        {"country": "country", "region": "region", "state_or_province": "state_or_province", "city": "city"},
        exact={"postal_code": pad_postal_code("postal_code")},
    )
    return surrogate_keys(members, PLACE_COLUMNS, "region_id").select("region_id", *PLACE_COLUMNS)


def dim_manager(managers: DataFrame) -> DataFrame:
    """One member per manager name of the managers file."""
    members = _labels(managers, {"manager_name": "manager"})
    return surrogate_keys(members, ["manager_name"], "manager_id").select("manager_id", "manager_name")


def dim_organized_region(managers: DataFrame, dim_manager_df: DataFrame) -> DataFrame:
    """Each (region, manager) pair of the managers file with the manager's id."""
    pairs = managers.groupBy(fold("region").alias("_f_region"), fold("manager").alias("_f_manager")).agg(
        display("region").alias("org_region")
    )
    lookup = dim_manager_df.select(fold("manager_name").alias("_f_manager"), "manager_id", "manager_name")
    joined = pairs.join(lookup, "_f_manager", "left").select("org_region", "manager_name", "manager_id")
    return surrogate_keys(joined, ["org_region", "manager_name"], "organized_region_id").select(
        "organized_region_id", "org_region", "manager_name", "manager_id"
    )


def category_labels(staged: DataFrame) -> DataFrame:
    """One row per product category, however it is spelled: its folded label and the trimmed
    spelling that sorts first among all staged lines."""
    return staged.groupBy(fold("product_category").alias("folded")).agg(display("product_category").alias("label"))


def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date")
    )


def managers_in_conflict(managers: DataFrame) -> DataFrame:
    """Sales regions listed with more than one distinct manager, a missing one included."""
    return (
        managers.groupBy(fold("region").alias("region"))
        .agg(F.count_distinct(F.struct(fold("manager"))).alias("managers"))
        .filter(F.col("managers") > 1)
    )


# ------------------------------------------------------------------------ fact, rejects


def returned_orders(returns: DataFrame) -> DataFrame:
    """Distinct order ids with at least one status ``Returned`` (trimmed, any case)."""
    return (
        returns.filter(fold("status") == F.lit("returned"))
        .select("order_id")
        .where(F.col("order_id").isNotNull())
        .distinct()
    )


def flag_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Add ``is_returned``: 1 if the line's order is in the returned list, else 0.

    The returned list holds one row per order, so repeated or conflicting return rows
    never add lines. It is stored first, so that lines without an order id, which share one
    join key, can be split over tasks.
    """
    flagged = stored(returned_orders(returns), "returned-orders").withColumn("_returned", F.lit(1))
    return (
        lines.join(flagged, "order_id", "left")
        .withColumn("is_returned", F.coalesce(F.col("_returned"), F.lit(0)).cast("int"))
        .drop("_returned")
    )


def default_measures(lines: DataFrame) -> DataFrame:
    """A missing discount or quantity becomes zero."""
    return lines.withColumns(
        {
            "discount": F.coalesce(F.col("discount"), F.lit(0).cast("decimal(10,2)")),
            "quantity_ordered_new": F.coalesce(F.col("quantity_ordered_new"), F.lit(0)).cast("int"),
        }
    )


def check_lines(staged: DataFrame, managers: DataFrame, calendar=DEFAULT_CALENDAR) -> DataFrame:
    """Add ``reason``: the first check a staged line fails, NULL if it loads."""
    start, end = calendar
    managed = managers.select(fold("region").alias("_f_sales_region")).distinct().withColumn("_managed", F.lit(True))
    c = F.col
    reason = (
        F.when(c("order_date").isNull() | ~c("order_date").between(F.lit(start), F.lit(end)), "order_date")
        .when(c("order_priority").isNull(), "order_priority")
        .when(c("ship_mode").isNull(), "ship_mode")
        .when(c("customer_id").isNull() | c("customer_name").isNull() | c("customer_segment").isNull(), "customer")
        .when(
            c("product_name").isNull()
            | c("product_category").isNull()
            | c("product_sub_category").isNull()
            | c("product_container").isNull(),
            "product",
        )
        .when(
            c("postal_code").isNull()
            | c("city").isNull()
            | c("country").isNull()
            | c("region").isNull()
            | c("state_or_province").isNull(),
            "place",
        )
        .when(c("_managed").isNull(), "sales_region")
    )
    return (
        staged.withColumn("_f_sales_region", fold("region"))
        .join(managed, "_f_sales_region", "left")
        .withColumn("reason", reason)
        .drop("_managed")
    )


def reject_lines(staged: DataFrame, managers: DataFrame, calendar=DEFAULT_CALENDAR) -> DataFrame:
    """Staged lines (repeats kept) that the full load cannot key, with all 25 staged
    columns and the reason."""
    checked = check_lines(staged, managers, calendar)
    return checked.filter(F.col("reason").isNotNull()).select(*ORDER_LINE_SCHEMA.fieldNames(), "reason")


def coded_spellings(spelled: DataFrame, members: DataFrame, keys: dict[str, Column], id_col: str, name: str) -> tuple[int, DataFrame]:
    """Member ids by code, where the code is a 64-bit hash of a key as lines spell it, and the hash's seed.

    ``keys`` maps the columns of ``spelled`` to their matching form, in the order of the members'
    key columns. Lines then carry one number to the lookup instead of long labels. The seed is one
    under which no two spellings share a code. Every spelling is listed, so equal codes mean equal keys.
    """
    columns = [f"_k{i}" for i in range(len(keys))]
    known = spelled.select(*keys).dropna().distinct()
    known = known.select("*", *[key.alias(c) for c, key in zip(columns, keys.values())])
    known = stored(known.join(members.toDF("_id", *columns), columns).drop(*columns), f"known-{name}")
    for seed in range(5):
        code = F.xxhash64(F.lit(seed), *keys).alias(f"_c_{name}")
        coded = stored(known.select(code, F.col("_id").alias(id_col)), f"codes-{name}")
        if coded.groupBy(f"_c_{name}").count().filter("count > 1").isEmpty():
            return seed, coded
    raise IntegrityError(f"two members of {name} have the same natural key")


def key_lines(loadable: DataFrame, dims: dict[str, DataFrame], spelled: dict[str, DataFrame]) -> DataFrame:
    """Give each loadable staged line the ids of its six members (inner joins: every check has
    passed, so every key has a member). The result keeps no label."""
    product = canonical_members(
        dims["dim_product"],
        [fold(c) for c in PRODUCT_TEXT],
        "product_id",
        prefer=[F.col("product_base_margin").asc_nulls_last()],
    )
    customer = ["customer_id", "customer_name", "customer_segment"]
    coded = {
        "place": (PLACE_COLUMNS, dims["dim_region"].select("region_id", *[fold(c) for c in PLACE_COLUMNS[:-1]], "postal_code")),
        "product": (SPELLED["product"][:-1], product.select("product_id", *[fold(c) for c in PRODUCT_TEXT])),
        "customer": (customer, dims["dim_customer"].select("customer_id", "customer_key", *[fold(c) for c in customer[1:]])),
    }
    exact = {"customer_id": F.col("customer_id"), "postal_code": pad_postal_code("postal_code")}

    def member_codes(name: str):
        columns, members = coded[name]
        return coded_spellings(spelled[name], members, {c: exact.get(c, fold(c)) for c in columns}, members.columns[0], name)

    codes = run_concurrently({name: (lambda n=name: member_codes(n)) for name in coded})
    labels = {"order_priority": "dim_order_priority", "ship_mode": "dim_ship_mode", "org_region": "dim_organized_region"}
    lines = loadable.select(
        "order_id", "order_date", "ship_date", "profit", "sales", "unit_price", "shipping_cost", "discount", "quantity_ordered_new",
        *[fold("region" if c == "org_region" else c).alias(f"_f_{c}") for c in labels],
        *[F.xxhash64(F.lit(codes[name][0]), *columns).alias(f"_c_{name}") for name, (columns, _) in coded.items()],
    )
    for label, table in labels.items():
        id_col = table.removeprefix("dim_") + "_id"
        lines = lines.join(dims[table].select(fold(label).alias(f"_f_{label}"), id_col), f"_f_{label}").drop(f"_f_{label}")
    for name in coded:
        lines = lines.join(codes[name][1], f"_c_{name}").drop(f"_c_{name}")
    return lines


def build_fact(
    staged: DataFrame,
    returns: DataFrame,
    managers: DataFrame,
    dims: dict[str, DataFrame],
    calendar=DEFAULT_CALENDAR,
    spelled: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Distinct fact lines keyed to the dimensions, with return flags and zero defaults.

    Lines that differ only in ``row_id`` merge; ``line_id`` is unique and positive.
    It is assigned after a local sort of each de-duplicated partition, so the same
    input and settings give the same ids; nothing is re-shuffled for it.
    """
    checked = check_lines(staged, managers, calendar)
    loadable = checked.filter(F.col("reason").isNull())
    keyed = default_measures(flag_returns(key_lines(loadable, dims, spelled or spellings(staged)), returns))
    values = keyed.select(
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
        F.col("shipping_cost").alias("ship_cost"),
        "discount",
        "quantity_ordered_new",
    ).distinct()
    ordered = values.sortWithinPartitions("order_date", *[c for c in values.columns if c != "order_date"])
    return ordered.withColumn("line_id", F.monotonically_increasing_id() + 1).select(*FACT_COLUMNS)


# ------------------------------------------------------------------------------ checks


def repeated_ids(lines: DataFrame, name: str) -> int:
    """How many ids occur more than once, plus the rows without an id.

    Ids are counted in blocks of 64 neighbours, each with one bit per id. Ids are stored in runs,
    so a task reduces its lines about 64 times before the shuffle. Only lines in blocks with
    more rows than bits are counted one by one.
    """
    block = F.shiftright(name, 6)
    bit = F.expr(f"shiftleft(1L, CAST({name} & 63 AS INT))")
    blocks = lines.groupBy(block.alias("_block")).agg(F.bit_or(bit).alias("_bits"), F.count(F.lit(1)).alias("_n"))
    wrong = stored(blocks.filter(F.col("_block").isNull() | (F.bit_count("_bits") < F.col("_n"))), "id-blocks")
    missing = wrong.filter("_block is null").agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    suspects = lines.select(name, block.alias("_block")).join(wrong, "_block", "left_semi")
    return missing + (0 if wrong.isEmpty() else suspects.groupBy(name).count().filter("count > 1").count())


def check_integrity(store: WarehouseStore) -> DataFrame:
    """Primary-key, foreign-key and unique-region violations of a written warehouse.

    Each check is a grouped count or an anti join, combined into one small result.
    """
    t = {name: store.read(name) for name in DIMENSION_TABLES}
    fact = store.fact()
    pks = [
        ("pk_dim_order_priority", t["dim_order_priority"], "order_priority_id"),
        ("pk_dim_ship_mode", t["dim_ship_mode"], "ship_mode_id"),
        ("pk_dim_product", t["dim_product"], "product_id"),
        ("pk_dim_customer", t["dim_customer"], "customer_id"),
        ("pk_dim_date", t["dim_date"], "date"),
        ("pk_dim_region", t["dim_region"], "region_id"),
        ("pk_dim_manager", t["dim_manager"], "manager_id"),
        ("pk_dim_organized_region", t["dim_organized_region"], "organized_region_id"),
    ]
    lines = F.lit(repeated_ids(fact, "line_id")).cast("bigint").alias("violations")
    parts = [fact.sparkSession.range(1).select(F.lit("pk_fact_sales").alias("check"), lines)]
    for name, df, key in pks:
        dup = (
            df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .select(
                F.when(F.col(key).isNull(), F.col("_n"))
                .when(F.col("_n") > 1, F.lit(1))
                .otherwise(F.lit(0))
                .alias("v")
            )
            .agg(F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("violations"))
            .select(F.lit(name).alias("check"), "violations")
        )
        parts.append(dup)
    fact_fks = [
        ("fk_fact_sales_order_priority_id", "order_priority_id", t["dim_order_priority"], "order_priority_id"),
        ("fk_fact_sales_ship_mode_id", "ship_mode_id", t["dim_ship_mode"], "ship_mode_id"),
        ("fk_fact_sales_product_id", "product_id", t["dim_product"], "product_id"),
        ("fk_fact_sales_customer_id", "customer_id", t["dim_customer"], "customer_id"),
        ("fk_fact_sales_organized_region_id", "organized_region_id", t["dim_organized_region"], "organized_region_id"),
        ("fk_fact_sales_region_id", "region_id", t["dim_region"], "region_id"),
        ("fk_fact_sales_order_date", "order_date", t["dim_date"], "date"),
    ]
    # Lines are counted per key before any join, so a key with many lines is one row there.
    number = lambda df, c: (F.unix_date(c) if df.schema[c].dataType.typeName() == "date" else F.col(c)).cast("bigint").alias("_k")
    used = [F.struct(F.lit(i).alias("_check"), number(fact, col)) for i, (_, col, _, _) in enumerate(fact_fks)]
    counted = (
        fact.select(F.inline(F.array(*used)))
        .where(F.col("_k").isNotNull())
        .groupBy("_check", "_k")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("check", F.array(*[F.lit(name) for name, *_ in fact_fks])[F.col("_check")])
    )
    known = zeros = None
    for name, _, parent, pcol in fact_fks:
        present = parent.select(F.lit(name).alias("check"), number(parent, pcol))
        zero = parent.sparkSession.range(1).select(F.lit(name).alias("check"), F.lit(0).cast("bigint").alias("_n"))
        known = present if known is None else known.unionByName(present)
        zeros = zero if zeros is None else zeros.unionByName(zero)
    missing = counted.join(known, ["check", "_k"], "left_anti").select("check", "_n").unionByName(zeros)
    parts.append(missing.groupBy("check").agg(F.sum("_n").cast("bigint").alias("violations")))
    manager_fk = (
        t["dim_organized_region"]
        .select(F.col("manager_id").alias("_k"))
        .where(F.col("_k").isNotNull())
        .join(t["dim_manager"].select(F.col("manager_id").alias("_k")), "_k", "left_anti")
        .agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
        .select(F.lit("fk_dim_organized_region_manager_id").alias("check"), "violations")
    )
    parts.append(manager_fk)
    unique_region = (
        t["dim_organized_region"]
        .groupBy(fold("org_region").alias("_r"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n") - 1)), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit("unique_org_region").alias("check"), "violations")
    )
    parts.append(unique_region)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class IntegrityError(RuntimeError):
    """The warehouse breaks a key rule; the load is not published."""


# ----------------------------------------------------------------------- the full load


@dataclass
class Warehouse:
    """A written warehouse: its store and calendar, with readers for its tables."""

    store: WarehouseStore
    calendar: tuple = DEFAULT_CALENDAR
    database: str | None = None
    counts: dict = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def table(self, name: str) -> DataFrame:
        if name == "fact_sales":
            return self.store.fact().select(*FACT_COLUMNS)
        return self.store.read(name)

    @property
    def fact(self) -> DataFrame:
        return self.table("fact_sales")

    def lines_between(self, start: dt.date | str | None, end: dt.date | str | None) -> DataFrame:
        """Fact lines with an order date in the range, read from the folders of its months alone."""
        days = [None if d is None else F.lit(d).cast("date") for d in (start, end)]
        lines = self.store.fact(tuple(None if d is None else month_number(d) for d in days)).select(*FACT_COLUMNS)
        lines = lines if days[0] is None else lines.filter(F.col("order_date") >= days[0])
        return lines if days[1] is None else lines.filter(F.col("order_date") <= days[1])

    def dims(self) -> dict[str, DataFrame]:
        return {name: self.store.read(name) for name in DIMENSION_TABLES}


def full_warehouse_load(
    spark: SparkSession,
    order_lines: DataFrame,
    returns: DataFrame,
    managers: DataFrame,
    location: str,
    calendar=DEFAULT_CALENDAR,
    database: str | None = None,
) -> Warehouse:
    """Stage the inputs, build and write the dimensions, then the fact and the rejects.

    ``location`` must be a new folder. A rerun writes a new folder and re-points the
    catalog tables of ``database`` to it, replacing every table. The load fails before
    writing anything if a sales region has two managers, and after writing (without
    registering the tables) if any key check fails.
    """
    store = WarehouseStore(spark, location)
    staged, staged_returns, staged_managers = stage_inputs(order_lines, returns, managers)
    if not managers_in_conflict(staged_managers).isEmpty():
        raise IntegrityError("a sales region has two managers")

    run_concurrently(
        {
            "staging_order": lambda: store.write(staged, "staging_order"),
            "staging_return": lambda: store.write(staged_returns, "staging_return"),
            "staging_user": lambda: store.write(staged_managers, "staging_user"),
        }
    )
    staged, staged_returns, staged_managers = (
        store.read("staging_order"),
        store.read("staging_return"),
        store.read("staging_user"),
    )

    def managers_then_regions():
        store.write(dim_manager(staged_managers), "dim_manager")
        store.write(dim_organized_region(staged_managers, store.read("dim_manager")), "dim_organized_region")

    spelled = spellings(staged)
    run_concurrently(
        {
            "dim_order_priority": lambda: store.write(dim_order_priority(spelled["order_priority"]), "dim_order_priority"),
            "dim_ship_mode": lambda: store.write(dim_ship_mode(spelled["ship_mode"]), "dim_ship_mode"),
            "dim_product": lambda: store.write(dim_product(spelled["product"]), "dim_product"),
            "dim_customer": lambda: store.write(dim_customer(spelled["customer"]), "dim_customer"),
            "dim_region": lambda: store.write(dim_region(spelled["place"]), "dim_region"),
            "dim_date": lambda: store.write(dim_date(spark, *calendar), "dim_date"),
            "managers": managers_then_regions,
        }
    )

    dims = {name: store.read(name) for name in DIMENSION_TABLES}
    fact = build_fact(staged, staged_returns, staged_managers, dims, calendar, spelled)
    stored_fact = fact.withColumns(
        {
            "source_row_id": F.lit(None).cast("bigint"),
            "batch_id": F.lit(BASE_BATCH).cast("bigint"),
            "delivery": F.lit(BASE_DELIVERY),
        }
    )

    def facts_then_totals():
        last = store.write_facts(stored_fact, gather=False)  # every task has lines enough for files of their own
        add_member_totals(store, BASE_DELIVERY)
        store.commit_base(last)

    run_concurrently(
        {
            "fact_sales": facts_then_totals,
            "category_labels": lambda: store.write(category_labels(spelled["product"]), "category_labels"),
            "rejects": lambda: store.write(reject_lines(staged, staged_managers, calendar), "rejects"),
        }
    )

    failed = check_integrity(store).filter(F.col("violations") > 0)
    if not failed.isEmpty():
        raise IntegrityError("key checks failed: " + ", ".join(r["check"] for r in failed.collect()))

    wh = Warehouse(store, calendar, database)
    if database:
        register_catalog(spark, store, database, DIMENSION_TABLES + ["fact_sales", "rejects"])
    return wh


def table_counts(wh: Warehouse) -> DataFrame:
    """Row count of every warehouse table, as scanned: one small aggregate per table."""
    parts = [
        wh.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in DIMENSION_TABLES + ["fact_sales", "rejects"]
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------- check SQL

# DuckDB SQL that builds the same warehouse from the input tables: dimensions with ids
# in natural-key order, the canonical product per key, the de-duplicated fact, and the
# star of the fact with every member label. Report SQL appends its SELECT to this.
PADDED_POSTAL = "lpad(CAST({c} AS VARCHAR), CAST(greatest(length(CAST({c} AS VARCHAR)), 5) AS INTEGER), '0')"

WAREHOUSE_SQL = """
WITH managed AS (
  SELECT DISTINCT lower(trim(region)) AS k FROM region_managers WHERE region IS NOT NULL
),
checked AS (
  SELECT s.*,
    CASE
      WHEN s.order_date IS NULL OR s.order_date < DATE '2015-01-01' OR s.order_date > DATE '2015-12-31' THEN 'order_date'
      WHEN s.order_priority IS NULL THEN 'order_priority'
      WHEN s.ship_mode IS NULL THEN 'ship_mode'
      WHEN s.customer_id IS NULL OR s.customer_name IS NULL OR s.customer_segment IS NULL THEN 'customer'
      WHEN s.product_name IS NULL OR s.product_category IS NULL OR s.product_sub_category IS NULL
        OR s.product_container IS NULL THEN 'product'
      WHEN s.postal_code IS NULL OR s.city IS NULL OR s.country IS NULL OR s.region IS NULL
        OR s.state_or_province IS NULL THEN 'place'
      WHEN lower(trim(s.region)) NOT IN (SELECT k FROM managed) THEN 'sales_region'
    END AS reason
  FROM order_lines s
),
dim_order_priority AS (
  SELECT row_number() OVER (ORDER BY order_priority NULLS LAST) AS order_priority_id, order_priority
  FROM (SELECT min(trim(order_priority)) AS order_priority FROM order_lines GROUP BY lower(trim(order_priority)))
),
dim_ship_mode AS (
  SELECT row_number() OVER (ORDER BY ship_mode NULLS LAST) AS ship_mode_id, ship_mode
  FROM (SELECT min(trim(ship_mode)) AS ship_mode FROM order_lines GROUP BY lower(trim(ship_mode)))
),
dim_product AS (
  SELECT row_number() OVER (ORDER BY product_category NULLS LAST, product_subcategory NULLS LAST,
           product_container NULLS LAST, product_name NULLS LAST, product_base_margin NULLS LAST) AS product_id,
         product_category, product_subcategory, product_container, product_name, product_base_margin
  FROM (
    SELECT min(trim(product_category)) AS product_category, min(trim(product_sub_category)) AS product_subcategory,
           min(trim(product_container)) AS product_container, min(trim(product_name)) AS product_name,
           product_base_margin
    FROM order_lines
    GROUP BY lower(trim(product_category)), lower(trim(product_sub_category)), lower(trim(product_container)),
             lower(trim(product_name)), product_base_margin
  )
),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY customer_key NULLS LAST, customer_name NULLS LAST, customer_segment NULLS LAST)
           AS customer_id,
         customer_key, customer_name, customer_segment
  FROM (
    SELECT customer_id AS customer_key, min(trim(customer_name)) AS customer_name,
           min(trim(customer_segment)) AS customer_segment
    FROM order_lines GROUP BY customer_id, lower(trim(customer_name)), lower(trim(customer_segment))
  )
),
dim_region AS (
  SELECT row_number() OVER (ORDER BY country NULLS LAST, region NULLS LAST, state_or_province NULLS LAST,
           city NULLS LAST, postal_code NULLS LAST) AS region_id,
         country, region, state_or_province, city, postal_code
  FROM (
    SELECT min(trim(country)) AS country, min(trim(region)) AS region,
           min(trim(state_or_province)) AS state_or_province, min(trim(city)) AS city,
           """ + PADDED_POSTAL.format(c="postal_code") + """ AS postal_code
    FROM order_lines
    GROUP BY lower(trim(country)), lower(trim(region)), lower(trim(state_or_province)), lower(trim(city)),
             """ + PADDED_POSTAL.format(c="postal_code") + """
  )
),
dim_manager AS (
  SELECT row_number() OVER (ORDER BY manager_name NULLS LAST) AS manager_id, manager_name
  FROM (SELECT min(trim(manager)) AS manager_name FROM region_managers GROUP BY lower(trim(manager)))
),
dim_organized_region AS (
  SELECT row_number() OVER (ORDER BY org_region NULLS LAST, manager_name NULLS LAST) AS organized_region_id,
         org_region, manager_name, manager_id
  FROM (
    SELECT min(trim(r.region)) AS org_region, m.manager_name, m.manager_id
    FROM region_managers r LEFT JOIN dim_manager m ON lower(trim(r.manager)) = lower(m.manager_name)
    GROUP BY lower(trim(r.region)), lower(trim(r.manager)), m.manager_name, m.manager_id
  )
),
product_lookup AS (
  SELECT product_id, fc, fs, fk, fn FROM (
    SELECT product_id, lower(product_category) AS fc, lower(product_subcategory) AS fs,
           lower(product_container) AS fk, lower(product_name) AS fn,
           row_number() OVER (PARTITION BY lower(product_category), lower(product_subcategory),
                              lower(product_container), lower(product_name)
                              ORDER BY product_base_margin NULLS LAST, product_id) AS rn
    FROM dim_product
  ) WHERE rn = 1
),
returned AS (
  SELECT DISTINCT order_id FROM order_returns WHERE lower(trim(status)) = 'returned' AND order_id IS NOT NULL
),
fact AS (
  SELECT DISTINCT c.order_id, p.product_id, sm.ship_mode_id, op.order_priority_id, cu.customer_id,
         orr.organized_region_id, re.region_id, c.profit, c.sales, c.ship_date,
         CASE WHEN rt.order_id IS NOT NULL THEN 1 ELSE 0 END AS is_returned,
         c.unit_price, c.order_date, c.shipping_cost AS ship_cost,
         CAST(coalesce(c.discount, 0) AS DECIMAL(10,2)) AS discount,
         CAST(coalesce(c.quantity_ordered_new, 0) AS INTEGER) AS quantity_ordered_new
  FROM checked c
  JOIN dim_order_priority op ON lower(trim(c.order_priority)) = lower(op.order_priority)
  JOIN dim_ship_mode sm ON lower(trim(c.ship_mode)) = lower(sm.ship_mode)
  JOIN dim_organized_region orr ON lower(trim(c.region)) = lower(orr.org_region)
  JOIN dim_customer cu ON c.customer_id = cu.customer_key AND lower(trim(c.customer_name)) = lower(cu.customer_name)
       AND lower(trim(c.customer_segment)) = lower(cu.customer_segment)
  JOIN product_lookup p ON lower(trim(c.product_category)) = p.fc AND lower(trim(c.product_sub_category)) = p.fs
       AND lower(trim(c.product_container)) = p.fk AND lower(trim(c.product_name)) = p.fn
  JOIN dim_region re ON lower(trim(c.country)) = lower(re.country) AND lower(trim(c.region)) = lower(re.region)
       AND lower(trim(c.state_or_province)) = lower(re.state_or_province) AND lower(trim(c.city)) = lower(re.city)
       AND """ + PADDED_POSTAL.format(c="c.postal_code") + """ = re.postal_code
  LEFT JOIN returned rt ON c.order_id = rt.order_id
  WHERE c.reason IS NULL
),
star AS (
  SELECT f.*, op.order_priority, sm.ship_mode,
         p.product_category, p.product_subcategory, p.product_container, p.product_name, p.product_base_margin,
         cu.customer_key, cu.customer_name, cu.customer_segment,
         re.country, re.region, re.state_or_province, re.city, re.postal_code,
         orr.org_region, orr.manager_id, orr.manager_name
  FROM fact f
  LEFT JOIN dim_order_priority op ON f.order_priority_id = op.order_priority_id
  LEFT JOIN dim_ship_mode sm ON f.ship_mode_id = sm.ship_mode_id
  LEFT JOIN dim_product p ON f.product_id = p.product_id
  LEFT JOIN dim_customer cu ON f.customer_id = cu.customer_id
  LEFT JOIN dim_region re ON f.region_id = re.region_id
  LEFT JOIN dim_organized_region orr ON f.organized_region_id = orr.organized_region_id
)
"""

DIM_ORDER_PRIORITY_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_order_priority"
DIM_SHIP_MODE_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_ship_mode"
DIM_PRODUCT_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_product"
DIM_CUSTOMER_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_customer"
DIM_REGION_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_region"
DIM_MANAGER_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_manager"
DIM_ORGANIZED_REGION_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_organized_region"
FACT_WITHOUT_LINE_ID_SQL = WAREHOUSE_SQL + "SELECT * FROM fact"
REJECT_LINES_SQL = WAREHOUSE_SQL + (
    "SELECT row_id, order_id, order_date, region, reason FROM checked WHERE reason IS NOT NULL"
)
TABLE_COUNTS_SQL = WAREHOUSE_SQL + """
SELECT 'dim_order_priority' AS table_name, count(*) AS row_count FROM dim_order_priority
UNION ALL SELECT 'dim_ship_mode', count(*) FROM dim_ship_mode
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_date', 365
UNION ALL SELECT 'dim_region', count(*) FROM dim_region
UNION ALL SELECT 'dim_manager', count(*) FROM dim_manager
UNION ALL SELECT 'dim_organized_region', count(*) FROM dim_organized_region
UNION ALL SELECT 'fact_sales', count(*) FROM fact
UNION ALL SELECT 'rejects', count(*) FROM checked WHERE reason IS NOT NULL
"""
CANONICAL_PRODUCTS_SQL = WAREHOUSE_SQL + """
SELECT min(product_category) AS product_category, min(product_subcategory) AS product_subcategory,
       min(product_container) AS product_container, min(product_name) AS product_name,
       min(product_base_margin) AS product_base_margin
FROM dim_product
GROUP BY lower(product_category), lower(product_subcategory), lower(product_container), lower(product_name)
"""
