"""The incremental load: add later sales batches to a written warehouse.

A batch is one ``batch_id``'s lines from its latest delivery. Several batches load
together in one pass, which gives the same members as loading them one by one in
``batch_id`` order: a new member takes the attributes of its key's first line by
(batch_id, row_id), and existing members never change.

Batch keys differ from the full load's: customer key; product name; state plus padded
postal code; priority, ship mode and sales region labels (trimmed, any case). A line
whose key is NULL or empty cannot be keyed and goes to the batch rejects.

Order of writes: new members, then missing calendar dates, then each batch's fact
lines and their totals into a new delivery folder, then the rejects, and last the commit rows that make
the new folders visible. Re-running any step adds nothing twice: members and dates are
anti-joined against the store, and a re-applied delivery replaces its own lines.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.labels import blank, fold, trimmed
from ledgerline.functions.parsing import lenient_date, pad_postal_code, strict_integer
from ledgerline.operators.joins import stored as stored_lookup
from ledgerline.operators.keys import next_id_start, surrogate_keys
from ledgerline.plans.member_totals import add_member_totals
from ledgerline.plans.warehouse import IntegrityError, Warehouse, default_measures, flag_returns, repeated_ids
from ledgerline.schemas import FACT_COLUMNS
from ledgerline.session import run_concurrently
from ledgerline.sources.staging import latest_deliveries, read_batch
from ledgerline.sources.store import PARTS

KEY_NAMES = ["customer", "product", "place", "order_priority", "ship_mode", "sales_region"]


def prepare(lines: DataFrame) -> DataFrame:
    """Typed batch lines with their folded batch keys and the padded postal code."""
    typed = read_batch(lines)
    return typed.withColumns(
        {
            "postal_text": pad_postal_code("postal_code"),
            "_k_customer": F.col("customer_key"),
            "_k_product": fold("product_name"),
            "_k_state": fold("state_or_province"),
            "_k_order_priority": fold("order_priority"),
            "_k_ship_mode": fold("ship_mode"),
            "_k_sales_region": fold("region"),
        }
    )


def key_blank(name: str) -> Column:
    """The batch key ``name`` of a prepared line is NULL or empty."""
    return {
        "customer": F.col("customer_key").isNull(),
        "product": blank("product_name"),
        "place": blank("state_or_province") | F.col("postal_text").isNull(),
        "order_priority": blank("order_priority"),
        "ship_mode": blank("ship_mode"),
        "sales_region": blank("region"),
    }[name]


def _first_line(prepared: DataFrame, keys: list[str], attrs: dict[str, Column]) -> DataFrame:
    """Per key, the attributes of its line with the lowest (batch_id, row_id).

    ``min_by`` aggregates partially on each task, so a key holding a large share of the
    lines is reduced before the shuffle.
    """
    first = F.min_by(F.struct(*[c.alias(n) for n, c in attrs.items()]), F.struct("batch_id", "row_id"))
    return prepared.groupBy(*keys).agg(first.alias("_first")).select(*keys, "_first.*")


def member_candidates(prepared: DataFrame) -> dict[str, DataFrame]:
    """Candidate members of the six dimensions, one per non-blank batch key."""
    usable = {name: prepared.filter(~key_blank(name)) for name in KEY_NAMES}
    return {
        "customer": _first_line(
            usable["customer"],
            ["_k_customer"],
            {"customer_name": trimmed("customer_name"), "customer_segment": trimmed("customer_segment")},
        ),
        "product": _first_line(
            usable["product"],
            ["_k_product"],
            {
                "product_category": trimmed("product_category"),
                "product_subcategory": trimmed("product_subcategory"),
                "product_container": trimmed("product_container"),
                "product_name": trimmed("product_name"),
                "product_base_margin": F.col("product_base_margin"),
            },
        ),
        "place": _first_line(
            usable["place"],
            ["_k_state", "postal_text"],
            {
                "country": trimmed("country"),
                "region": trimmed("region"),
                "state_or_province": trimmed("state_or_province"),
                "city": trimmed("city"),
            },
        ),
        "order_priority": _first_line(usable["order_priority"], ["_k_order_priority"], {"order_priority": trimmed("order_priority")}),
        "ship_mode": _first_line(usable["ship_mode"], ["_k_ship_mode"], {"ship_mode": trimmed("ship_mode")}),
        "sales_region": _first_line(usable["sales_region"], ["_k_sales_region"], {"org_region": trimmed("region")}),
    }


# Per dimension: table, id column, existing-key expressions (matching the candidate's
# key columns), stored columns in order, and the sort order of new ids.
def dimensions() -> dict:
    """Per batch key: table, id column, key expressions, stored columns, id order."""
    return {
    "customer": (
        "dim_customer",
        "customer_id",
        {"_k_customer": F.col("customer_key")},
        ["customer_id", "customer_key", "customer_name", "customer_segment"],
        ["_k_customer"],
    ),
    "product": (
        "dim_product",
        "product_id",
        {"_k_product": fold("product_name")},
        ["product_id", "product_category", "product_subcategory", "product_container", "product_name", "product_base_margin"],
        ["_k_product"],
    ),
    "place": (
        "dim_region",
        "region_id",
        {"_k_state": fold("state_or_province"), "postal_text": F.col("postal_code")},
        ["region_id", "country", "region", "state_or_province", "city", "postal_code"],
        ["_k_state", "postal_text"],
    ),
    "order_priority": (
        "dim_order_priority",
        "order_priority_id",
        {"_k_order_priority": fold("order_priority")},
        ["order_priority_id", "order_priority"],
        ["_k_order_priority"],
    ),
    "ship_mode": (
        "dim_ship_mode",
        "ship_mode_id",
        {"_k_ship_mode": fold("ship_mode")},
        ["ship_mode_id", "ship_mode"],
        ["_k_ship_mode"],
    ),
    "sales_region": (
        "dim_organized_region",
        "organized_region_id",
        {"_k_sales_region": fold("org_region")},
        ["organized_region_id", "org_region", "manager_name", "manager_id"],
        ["_k_sales_region"],
    ),
    }


def existing_keys(wh: Warehouse, name: str) -> DataFrame:
    """The batch keys of a dimension's current members, with the lowest id per key."""
    table, id_col, keys, _, _ = dimensions()[name]
    dim = wh.table(table)
    return dim.select(*[c.alias(k) for k, c in keys.items()], id_col).groupBy(*keys.keys()).agg(
        F.min(id_col).alias(id_col)
    )


def new_members(wh: Warehouse, candidates: DataFrame, name: str) -> DataFrame:
    """Candidates whose batch key no current member holds, with new ids above the
    current maximum, in the dimension's stored columns."""
    return numbered_members(wh, unseen_members(wh, candidates, name), name)


def unseen_members(wh: Warehouse, candidates: DataFrame, name: str) -> DataFrame:
    """Candidates whose batch key no current member holds."""
    _, id_col, keys, _, _ = dimensions()[name]
    return candidates.join(existing_keys(wh, name).drop(id_col), list(keys.keys()), "left_anti")


def numbered_members(wh: Warehouse, unseen: DataFrame, name: str) -> DataFrame:
    """Unseen candidates with new ids, as the dimension stores them."""
    table, id_col, _, stored, order = dimensions()[name]
    numbered = surrogate_keys(unseen, order, id_col, start=next_id_start(wh.table(table), id_col))
    if name == "customer":
        numbered = numbered.withColumn("customer_key", F.col("_k_customer"))
    if name == "place":
        numbered = numbered.withColumn("postal_code", F.col("postal_text"))
    if name == "sales_region":
        numbered = numbered.withColumns(
            {"manager_name": F.lit(None).cast("string"), "manager_id": F.lit(None).cast("bigint")}
        )
    return numbered.select(*stored)


def batch_dates(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL dates that raw batch lines mention as order or ship date, for
    each value of the columns ``by``."""
    both = F.explode(F.array(lenient_date("order_date"), lenient_date("ship_date")))
    return lines.select(*by, both.alias("date")).where(F.col("date").isNotNull()).distinct()


def new_dates(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Batch dates the calendar lacks; days between them are not added."""
    return batch_dates(lines).join(wh.table("dim_date"), "date", "left_anti")


def resolve(wh: Warehouse, prepared: DataFrame) -> DataFrame:
    """Each prepared line with its six member ids (NULL when its key is blank or has no
    member) and a ``<key>_found`` flag per key."""
    lookups = run_concurrently(
        {name: (lambda n=name: stored_lookup(existing_keys(wh, n), f"keys-{n}")) for name in KEY_NAMES}
    )
    out = prepared
    for name in KEY_NAMES:
        _, id_col, keys, _, _ = dimensions()[name]
        out = out.join(lookups[name], list(keys.keys()), "left")
        out = out.withColumn(id_col, F.when(~key_blank(name), F.col(id_col)))
        out = out.withColumn(f"{name}_found", F.col(id_col).isNotNull())
    return out


def routed(resolved: DataFrame) -> DataFrame:
    """Add ``route``: ``fact`` if every key resolved, else ``reject``."""
    ok = F.lit(True)
    for name in KEY_NAMES:
        ok = ok & F.col(f"{name}_found")
    return resolved.withColumn("route", F.when(ok, F.lit("fact")).otherwise(F.lit("reject")))


def unmapped_counts(resolved: DataFrame) -> DataFrame:
    """Lines per key whose key could not be resolved (0 when none), in one pass."""
    wide = resolved.agg(*[F.count_if(~F.col(f"{n}_found")).alias(n) for n in KEY_NAMES])
    rows = [F.struct(F.lit(n).alias("key_name"), F.col(n).cast("bigint").alias("unmapped")) for n in KEY_NAMES]
    return wide.select(F.inline(F.array(*rows)))


def fact_rows(resolved: DataFrame, returns: DataFrame, first_id: int) -> DataFrame:
    """Fact lines of the routed-to-fact batch lines, with return flags, zero defaults
    and ids counted upward from ``first_id``."""
    lines = resolved.filter(F.col("route") == "fact")
    numbered = surrogate_keys(lines, ["batch_id", "row_id"], "line_id", first_id)
    flagged = default_measures(flag_returns(numbered, returns))
    return flagged.select(
        "line_id",
        *[c for c in FACT_COLUMNS if c != "line_id"],
        F.col("row_id").alias("source_row_id"),
        "batch_id",
        "delivery",
    )


def _delivery(attempt: str) -> Column:
    micros = F.unix_micros(F.col("loaded_at")).cast("string")
    return F.concat(F.lit("d"), F.lpad(micros, 20, "0"), F.lit(f"-{attempt}"))


def pending_deliveries(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Lines of each batch's latest delivery that the warehouse has not applied.

    A delivery newer than the applied one is taken whole. Of the applied delivery itself,
    which may arrive in several files, only lines that are not stored yet are taken. The
    commits tell which is which; stored lines are read for such continued batches alone.
    """
    store = wh.store
    applied = store.committed_deliveries().groupBy("batch_id").agg(F.max("loaded_at").alias("_applied_at"))
    due = lines.groupBy("batch_id").agg(F.max("loaded_at").alias("loaded_at")).join(applied, "batch_id", "left")
    due = due.filter("_applied_at is null or loaded_at >= _applied_at")
    begun = F.coalesce(F.col("loaded_at") == F.col("_applied_at"), F.lit(False))
    due = stored_lookup(due.select("batch_id", "loaded_at", begun.alias("_begun")), "due-deliveries")
    known = lines.join(due, ["batch_id", "loaded_at"])
    continued = [r["batch_id"] for r in due.filter("_begun").collect()]  # one row per batch
    if not continued:
        return known.select(lines.columns)
    rows = store.visible_parts("fact_sales", continued).select("batch_id", F.col("source_row_id").alias("_row"))
    rows = rows.union(store.visible_parts("batch_rejects", continued).select("batch_id", "row_id"))
    more = known.filter("_begun").withColumn("_row", strict_integer("row_id", "bigint"))
    more = more.join(rows, ["batch_id", "_row"], "left_anti")
    return known.filter("not _begun").select(lines.columns).unionByName(more.select(lines.columns))


def store_lines(wh: Warehouse, prepared: DataFrame, returns: DataFrame, other_rejects: DataFrame | None = None) -> int:
    """Store prepared lines under their ``delivery``: new members, missing dates, then fact lines
    and rejects (with ``other_rejects``). Returns the highest line id; commits nothing."""
    store = wh.store
    candidates = member_candidates(prepared)

    def add_members(name: str):
        unseen = stored_lookup(unseen_members(wh, candidates[name], name), f"unseen-{name}")
        if not unseen.isEmpty():  # most batches bring no new member to most dimensions
            store.append(numbered_members(wh, unseen, name), dimensions()[name][0])

    def add_dates():
        dates = prepared.select(F.explode(F.array("order_date", "ship_date")).alias("date")).where("date is not null")
        store.append(dates.distinct().join(wh.table("dim_date"), "date", "left_anti"), "dim_date")

    run_concurrently({name: (lambda n=name: add_members(n)) for name in KEY_NAMES} | {"dates": add_dates})

    # Resolved once and checkpointed: the fact write, the reject check and the reject
    # write all read the same routed lines.
    resolved = routed(resolve(wh, prepared)).checkpoint(eager=True)
    fields = [c for c in prepared.columns if not c.startswith("_k_")]
    rejects = resolved.filter(F.col("route") == "reject").select(*fields, *[f"{n}_found" for n in KEY_NAMES])
    rejects = rejects if other_rejects is None else rejects.unionByName(other_rejects.select(rejects.columns))
    before = store.last_line_id()

    def write_rejects():
        if not rejects.isEmpty():
            store.append(rejects, "batch_rejects", partition_by=PARTS)

    facts = fact_rows(resolved, returns, before + 1)
    done = run_concurrently({"fact_sales": lambda: store.write_facts(facts), "batch_rejects": write_rejects})
    return max(before, done["fact_sales"])


def check_new_ids(wh: Warehouse, attempt: str, before: int) -> None:
    """Fail if lines just written share an id among themselves or with any earlier line.
    Reads the new folders alone; earlier ids end at ``before``."""
    new = wh.store.delivered_lines(attempt)
    low = new.agg(F.min("line_id")).first()[0]
    if low is not None and (low <= before or repeated_ids(new, "line_id")):
        raise IntegrityError("new fact lines repeat a line id")


def check_and_total(wh: Warehouse, attempt: str, before: int) -> None:
    """Check the ids of the lines just written and store their totals, side by side. Nothing of them is
    visible yet, so a failed check leaves no trace in reports."""
    run_concurrently(
        {
            "ids": lambda: check_new_ids(wh, attempt, before),
            "totals": lambda: add_member_totals(wh.store, attempt),
        }
    )


def load_increment(wh: Warehouse, lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Apply the batches of raw ``lines`` to the warehouse and return the applied
    deliveries (batch_id, loaded_at, delivery). Costs what the batches cost, however large
    the warehouse is: no fact line of another batch is read."""
    store = wh.store
    store.open_commits()
    attempt = uuid.uuid4().hex[:10]
    pending = pending_deliveries(wh, lines).withColumn("delivery", _delivery(attempt))
    prepared = prepare(pending).checkpoint(eager=True)  # parsed once for all the steps below
    applied = prepared.select("batch_id", "loaded_at", "delivery").distinct()
    if prepared.isEmpty():
        return applied
    before = store.last_line_id()
    last = store_lines(wh, prepared, returns)
    check_and_total(wh, attempt, before)
    # A further part of a delivery joins the revision that readers see.
    seen = store.committed_deliveries().select("batch_id", "loaded_at", "revision").distinct()
    commits = applied.join(seen, ["batch_id", "loaded_at"], "left").withColumns(
        {"revision": F.coalesce("revision", F.lit(0)), "facts": F.lit(True), "rejects": F.lit(True)}
    )
    store.commit(commits, last)
    return applied


def load_repaired_lines(wh: Warehouse, repaired: DataFrame, returns: DataFrame) -> DataFrame:
    """Load rejected lines that were repaired, and list them with their (batch_id, row_id).

    ``repaired`` has the columns of ``sales_files.unmapped_lines``. A line replaces the stored
    reject with its batch and row number; lines that match no reject, such as ones loaded
    before, are ignored. What still has no key stays rejected with its new values. Each touched
    batch gets a new revision, and one commit shows all of them.
    """
    store = wh.store
    store.open_commits()
    keys = ["batch_id", "row_id"]
    rejects = store.visible_parts("batch_rejects")
    if "loaded_at" not in rejects.columns:
        return repaired.select(*keys).limit(0)
    rejects = rejects.withColumn("batch_id", F.col("batch_id").cast("bigint"))
    fields = [c for c in repaired.columns if c not in ("batch_id", "missing_keys")]
    text = repaired.dropDuplicates(keys).select("batch_id", *[F.col(c).cast("string").alias(c) for c in fields])
    attempt = uuid.uuid4().hex[:10]
    open_rows = rejects.select("batch_id", F.col("row_id").cast("string").alias("row_id"), "loaded_at")
    lines = text.join(open_rows, keys).withColumn("delivery", _delivery(attempt)).checkpoint(eager=True)
    touched = [r["batch_id"] for r in lines.select("batch_id").distinct().collect()]  # one row per batch
    if not touched:
        return repaired.select(*keys).limit(0)
    prepared = prepare(lines).checkpoint(eager=True)
    others = rejects.filter(F.col("batch_id").isin(touched)).join(prepared.select(*keys), keys, "left_anti")
    before = store.last_line_id()
    last = store_lines(wh, prepared, returns, others.withColumn("delivery", _delivery(attempt)))
    check_and_total(wh, attempt, before)
    now = store.committed_deliveries().filter(F.col("batch_id").isin(touched)).withColumn("revision", F.col("revision") + 1)
    new = now.select("batch_id", "loaded_at", "revision").distinct().withColumns(
        {"delivery": _delivery(attempt), "facts": F.lit(True), "rejects": F.lit(True)}
    )
    store.commit(now.withColumn("rejects", F.lit(False)).select(*new.columns).unionByName(new), last)
    return prepared.select(*keys)


def loaded_lines(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Every visible batch fact line with its source line's keys: customer key, trimmed
    product name and padded postal code, plus the stored measures and flags."""
    fact = wh.store.fact().filter(F.col("batch_id") > 0)
    source = prepare(latest_deliveries(lines)).select(
        "batch_id",
        F.col("row_id").alias("source_row_id"),
        "customer_key",
        trimmed("product_name").alias("product_name"),
        F.col("postal_text").alias("postal_code"),
    )
    return fact.join(source, ["batch_id", "source_row_id"]).select(
        "batch_id",
        F.col("source_row_id").alias("row_id"),
        "order_id",
        "customer_key",
        "product_name",
        "postal_code",
        "order_date",
        "ship_date",
        "sales",
        "profit",
        "discount",
        "quantity_ordered_new",
        "is_returned",
    )


# --------------------------------------------------------------------- check SQL

LENIENT_DATE_SQL = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"
LENIENT_POSTAL_SQL = (
    "CASE WHEN TRY_CAST(trim(postal_code) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(postal_code) AS DECIMAL(38,10))) "
    "THEN TRY_CAST(TRY_CAST(trim(postal_code) AS DECIMAL(38,10)) AS INTEGER) END"
)
BATCH_ORDER_IDS_SQL = """
SELECT batch_id, CAST(loaded_at AS TIMESTAMP) AS loaded_at, row_id, CAST(trim(replace(order_id, ',', '')) AS BIGINT) AS order_id FROM batch_lines
"""
LENIENT_BATCH_FIELDS_SQL = f"""
SELECT batch_id, CAST(loaded_at AS TIMESTAMP) AS loaded_at, row_id, {LENIENT_POSTAL_SQL} AS postal_code,
       {LENIENT_DATE_SQL.format(c='order_date')} AS order_date, {LENIENT_DATE_SQL.format(c='ship_date')} AS ship_date
FROM batch_lines
"""
TYPED_BATCH_LINES_SQL = f"""
SELECT batch_id, CAST(loaded_at AS TIMESTAMP) AS loaded_at, CAST(trim(row_id) AS BIGINT) AS row_id,
       CAST(trim(replace(order_id, ',', '')) AS BIGINT) AS order_id,
       CAST(trim(customer_id) AS BIGINT) AS customer_key, {LENIENT_POSTAL_SQL} AS postal_code,
       {LENIENT_DATE_SQL.format(c='order_date')} AS order_date, {LENIENT_DATE_SQL.format(c='ship_date')} AS ship_date,
       CAST(trim(quantity_ordered_new) AS INTEGER) AS quantity_ordered_new,
       """ + ",\n       ".join(
    f"CAST(round(CAST(trim({src}) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS {dst}"
    for src, dst in [
        ("discount", "discount"),
        ("unit_price", "unit_price"),
        ("shipping_cost", "ship_cost"),
        ("product_base_margin", "product_base_margin"),
        ("profit", "profit"),
        ("sales", "sales"),
    ]
) + """,
       product_name, product_sub_category AS product_subcategory
FROM batch_lines
"""
BATCH_DATES_SQL = f"""
SELECT DISTINCT d AS date FROM (
  SELECT {LENIENT_DATE_SQL.format(c='order_date')} AS d FROM batch_lines
  UNION ALL SELECT {LENIENT_DATE_SQL.format(c='ship_date')} FROM batch_lines
) WHERE d IS NOT NULL
"""
DATES_MISSING_FROM_CALENDAR_SQL = (
    "SELECT date FROM (" + BATCH_DATES_SQL + ") WHERE date NOT BETWEEN DATE '2015-01-01' AND DATE '2015-12-31'"
)

_LATEST_TYPED_SQL = f"""
WITH latest AS (
  SELECT b.* FROM batch_lines b
  JOIN (SELECT batch_id, max(loaded_at) AS m FROM batch_lines GROUP BY batch_id) l
    ON b.batch_id = l.batch_id AND b.loaded_at = l.m
),
typed AS (
  SELECT batch_id, CAST(trim(row_id) AS BIGINT) AS row_id,
         CAST(trim(replace(order_id, ',', '')) AS BIGINT) AS order_id,
         CAST(trim(customer_id) AS BIGINT) AS customer_key, customer_name, customer_segment,
         product_name, product_category, product_sub_category, product_container,
         CAST(round(CAST(trim(product_base_margin) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS margin,
         state_or_province, order_priority, ship_mode, region,
         {LENIENT_POSTAL_SQL} AS postal_code,
         {LENIENT_DATE_SQL.format(c='order_date')} AS order_date, {LENIENT_DATE_SQL.format(c='ship_date')} AS ship_date,
         CAST(round(CAST(trim(sales) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS sales,
         CAST(round(CAST(trim(profit) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS profit,
         CAST(round(CAST(trim(discount) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS discount,
         CAST(trim(quantity_ordered_new) AS INTEGER) AS quantity_ordered_new
  FROM latest
),
flags AS (
  SELECT *,
         customer_key IS NOT NULL AS customer_found,
         coalesce(trim(product_name), '') <> '' AS product_found,
         coalesce(trim(state_or_province), '') <> '' AND postal_code IS NOT NULL AS place_found,
         coalesce(trim(order_priority), '') <> '' AS order_priority_found,
         coalesce(trim(ship_mode), '') <> '' AS ship_mode_found,
         coalesce(trim(region), '') <> '' AS sales_region_found
  FROM typed
)
"""
_ALL_FOUND = (
    "customer_found AND product_found AND place_found AND order_priority_found AND ship_mode_found "
    "AND sales_region_found"
)
BATCH_KEY_FLAGS_SQL = _LATEST_TYPED_SQL + """
SELECT batch_id, row_id, customer_found, product_found, place_found, order_priority_found, ship_mode_found,
       sales_region_found
FROM flags
"""
UNMAPPED_KEY_COUNTS_SQL = _LATEST_TYPED_SQL + """
SELECT key_name, unmapped FROM (
  SELECT 1 AS o, 'customer' AS key_name, count(*) FILTER (WHERE NOT customer_found) AS unmapped FROM flags
  UNION ALL SELECT 2, 'product', count(*) FILTER (WHERE NOT product_found) FROM flags
  UNION ALL SELECT 3, 'place', count(*) FILTER (WHERE NOT place_found) FROM flags
  UNION ALL SELECT 4, 'order_priority', count(*) FILTER (WHERE NOT order_priority_found) FROM flags
  UNION ALL SELECT 5, 'ship_mode', count(*) FILTER (WHERE NOT ship_mode_found) FROM flags
  UNION ALL SELECT 6, 'sales_region', count(*) FILTER (WHERE NOT sales_region_found) FROM flags
) ORDER BY o
"""
BATCH_LINE_ROUTES_SQL = _LATEST_TYPED_SQL + f"""
SELECT batch_id, row_id, CASE WHEN {_ALL_FOUND} THEN 'fact' ELSE 'reject' END AS route FROM flags
"""
LOADED_BATCH_LINES_SQL = _LATEST_TYPED_SQL + f"""
, returned AS (
  SELECT DISTINCT order_id FROM order_returns WHERE lower(trim(status)) = 'returned' AND order_id IS NOT NULL
)
SELECT f.batch_id, f.row_id, f.order_id, f.customer_key, trim(f.product_name) AS product_name,
       lpad(CAST(f.postal_code AS VARCHAR), CAST(greatest(length(CAST(f.postal_code AS VARCHAR)), 5) AS INTEGER), '0')
         AS postal_code,
       f.order_date, f.ship_date, f.sales, f.profit,
       CAST(coalesce(f.discount, 0) AS DECIMAL(10,2)) AS discount,
       CAST(coalesce(f.quantity_ordered_new, 0) AS INTEGER) AS quantity_ordered_new,
       CASE WHEN r.order_id IS NULL THEN 0 ELSE 1 END AS is_returned
FROM flags f LEFT JOIN returned r ON f.order_id = r.order_id
WHERE {_ALL_FOUND}
"""
BATCH_MEMBER_CANDIDATES_SQL = _LATEST_TYPED_SQL + """
, ranked_customers AS (
  SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY batch_id, row_id) AS rn
  FROM typed WHERE customer_key IS NOT NULL
),
ranked_products AS (
  SELECT *, row_number() OVER (PARTITION BY lower(trim(product_name)) ORDER BY batch_id, row_id) AS rn
  FROM typed WHERE product_name IS NOT NULL
)
SELECT 'customer' AS dimension, CAST(customer_key AS VARCHAR) AS natural_key, customer_name AS label_1,
       customer_segment AS label_2, CAST(NULL AS VARCHAR) AS label_3, CAST(NULL AS DECIMAL(10,2)) AS margin
FROM ranked_customers WHERE rn = 1
UNION ALL
SELECT 'product', trim(product_name), product_category, product_sub_category, product_container, margin
FROM ranked_products WHERE rn = 1
"""
NEW_BATCH_CUSTOMERS_SQL = _LATEST_TYPED_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY batch_id, row_id) AS rn
  FROM typed WHERE customer_key IS NOT NULL
)
SELECT customer_key, customer_name, customer_segment FROM ranked
WHERE rn = 1 AND customer_key NOT IN (SELECT customer_id FROM order_lines WHERE customer_id IS NOT NULL)
"""
