"""Retail star jobs: staging history, validated loads, marts and diagnostics.

The raw tables are extracts of five star tables loaded every ten minutes; each
load stamps ``uploaded_at`` on its lines and a key may be re-sent in later loads.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.catalog import LOAD_ORDER, RETAIL_TABLES, SCHEMAS
from tidewater.functions.hashing import fingerprint
from tidewater.functions.temporal import parse_iso_timestamp, service_months, utc_date
from tidewater.operators import aggregates, hierarchy, quality
from tidewater.operators.keys import assign_dense_keys
from tidewater.operators.upsert import upsert
from tidewater.operators.versions import change_versions, first_rows, latest_rows, rows_as_of, validity_intervals
from tidewater.plans.common import current, current_star, distinct_lines, raw, run_parallel, utc
from tidewater.session import new_workspace
from tidewater.sinks import storage, tables
from tidewater.sources.files import CSV_TIMESTAMP_FORMAT, csv_options
from tidewater.session import materialize

ORDER_ATTRS = ("bk", "client", "created_at", "closed_at")


def attributes(name: str) -> list[str]:
    """Every column of a raw table except its key and load stamp."""
    return [c for c in SCHEMAS[name].fieldNames() if c not in ("sk", "uploaded_at")]


# ---------------------------------------------------------------------------
# Scalar reports over raw lines


def order_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every distinct order line over its key and attributes (not the load stamp)."""
    lines = distinct_lines(raw(spark, root, "retail_orders"))
    return lines.select("sk", "uploaded_at", fingerprint(lines, ["sk", *ORDER_ATTRS]).alias("fingerprint"))


def order_instants(spark: SparkSession, root: str) -> DataFrame:
    """Order text timestamps parsed into UTC instants; unreadable text gives NULL."""
    lines = distinct_lines(raw(spark, root, "retail_orders"))
    return lines.select(
        "sk",
        "uploaded_at",
        parse_iso_timestamp("created_at").alias("created_ts"),
        parse_iso_timestamp("closed_at").alias("closed_ts"),
    )


def product_service_months(spark: SparkSession, root: str) -> DataFrame:
    """Current products' service time text ('12 years') as whole months."""
    products = current(spark, root, "retail_products")
    return products.select("sk", "service_time", service_months("service_time").alias("months"))


def with_item_defaults(items: DataFrame) -> DataFrame:
    """Complete partial item rows with the staging table's column defaults (discount 0.00)."""
    discount = F.coalesce(F.col("discount"), F.lit(0).cast("decimal(4,2)")).cast("decimal(4,2)")
    return items.withColumn("discount", discount).select(*SCHEMAS["retail_order_items"].fieldNames())


def items_with_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order-item lines completed with column defaults, shaped as the staging table."""
    return with_item_defaults(distinct_lines(raw(spark, root, "retail_order_items")))


# ---------------------------------------------------------------------------
# Staging history and the revenue mart


def item_is_valid(items: DataFrame):
    """Item lines fit for staging: amount and price above 0, discount not below 0 (NULL is 0)."""
    discount = F.coalesce(F.col("discount"), F.lit(0))
    ok = (F.col("amount") > 0) & (F.col("price") > 0) & (discount >= 0)
    return F.coalesce(ok, F.lit(False))


def stage_table(spark: SparkSession, lines: DataFrame, name: str, staging: str) -> DataFrame:
    """Append a table's new and changed versions to its staging history; returns what was added."""
    path = f"{staging}/{name}"
    history = spark.read.parquet(path) if storage.exists(spark, f"{path}/_SUCCESS") else None
    added = change_versions(lines, ["sk"], attributes(name), history=history)
    # The history's file list is fixed when the plan is built, so appending to the
    # folder being read is safe; new files only become visible at job commit.
    added.write.mode("append").parquet(path)
    return added


def quarantine(spark: SparkSession, rejected: DataFrame, path: str) -> None:
    """Append rejected lines not quarantined before, so a rerun adds no copies."""
    if storage.exists(spark, f"{path}/_SUCCESS"):
        seen = spark.read.parquet(path).select("sk", "uploaded_at")
        rejected = rejected.join(seen, ["sk", "uploaded_at"], "left_anti")
    rejected.write.mode("append").parquet(path)


def load_warehouse(spark: SparkSession, raw_root: str, staging: str, mart: str, raw_reader=None) -> DataFrame:
    """Raw extracts to staging history with fingerprints, then the product revenue mart.

    ``raw_root``, ``staging`` and ``mart`` are the three layers. Item lines failing
    the checks go to ``<staging>/retail_order_items_quarantine`` instead of history.
    The mart is published (as a new version) only after all five appends succeeded;
    rerunning over the same raw lines appends nothing.
    """
    reader = raw_reader or (lambda name: raw(spark, raw_root, name))

    def stage(name: str) -> None:
        lines = reader(name)
        if name == "retail_order_items":
            valid = item_is_valid(lines)
            quarantine(spark, lines.where(~valid), f"{staging}/{name}_quarantine")
            lines = lines.where(valid)
        stage_table(spark, lines, name, staging)

    # The five tables are independent: their jobs run side by side; any failure stops the mart.
    run_parallel({name: (lambda name=name: stage(name)) for name in RETAIL_TABLES})
    items = latest_rows(spark.read.parquet(f"{staging}/retail_order_items"))
    products = latest_rows(spark.read.parquet(f"{staging}/retail_products"))
    path = tables.publish(aggregates.product_revenue(items, products), f"{mart}/product_revenue")
    return spark.read.parquet(path)


def warehouse_revenue_mart(spark: SparkSession, root: str) -> DataFrame:
    """Run the warehouse load into fresh staging and mart layers and return the published mart."""
    work = new_workspace(spark, "warehouse")
    return load_warehouse(spark, root, f"{work}/stg", f"{work}/prod")


def product_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Units, gross and discount totals per product bk over current items."""
    items = current(spark, root, "retail_order_items", "product", "amount", "price", "discount")
    return aggregates.product_revenue(items, current(spark, root, "retail_products", "bk"))


# ---------------------------------------------------------------------------
# Version history of orders


def orders_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versions of every order: lines that are new for their key or change its attributes."""
    return change_versions(raw(spark, root, "retail_orders"), ["sk"], ORDER_ATTRS)


def orders_history(spark: SparkSession, root: str) -> DataFrame:
    """Append-only order history: new or changed versions only, stored with fingerprints.

    Later runs pass the stored history, so loads already applied add nothing.
    """
    path = f"{new_workspace(spark, 'orders-history')}/orders"
    append_history(spark, raw(spark, root, "retail_orders"), path, ORDER_ATTRS)
    return spark.read.parquet(path).select(*SCHEMAS["retail_orders"].fieldNames())


def append_history(spark: SparkSession, lines: DataFrame, path: str, attrs) -> None:
    """Append the new and changed versions of ``lines`` to the history at ``path``."""
    history = spark.read.parquet(path) if storage.exists(spark, f"{path}/_SUCCESS") else None
    change_versions(lines, ["sk"], attrs, history=history).write.mode("append").parquet(path)


def orders_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each order version, for joins by time."""
    versions = orders_versions(spark, root).drop("fingerprint")
    out = validity_intervals(versions, ["sk"])
    return out.select("sk", *ORDER_ATTRS, "valid_from", "valid_to", "is_current")


def client_moves(spark: SparkSession, root: str) -> DataFrame:
    """Order versions whose client differs from the previous version's: orders moved between clients.

    Built on the append-only history, so a re-sent line that changes nothing is no move.
    """
    versions = orders_versions(spark, root)
    by_key = Window.partitionBy("sk").orderBy("uploaded_at")
    chained = versions.select(
        "sk", "uploaded_at", F.lag("client").over(by_key).alias("from_client"), F.col("client").alias("to_client"),
        F.row_number().over(by_key).alias("_n"),
    )
    moved = chained.where((F.col("_n") > 1) & ~F.col("from_client").eqNullSafe(F.col("to_client")))
    return moved.select("sk", "uploaded_at", "from_client", "to_client")


def orders_at(spark: SparkSession, root: str, moment: str = "2026-06-15 12:00:00") -> DataFrame:
    """The orders table as it stood at ``moment`` (UTC)."""
    return rows_as_of(raw(spark, root, "retail_orders"), utc(moment))


def orders_upsert_actions(spark: SparkSession, root: str, split: str = "2026-06-16 00:00:00") -> DataFrame:
    """Upsert the snapshot loaded from ``split`` on into the one loaded before it, by sk.

    The result is published as a new table version and read back from there.
    """
    lines = raw(spark, root, "retail_orders")
    target = latest_rows(lines.where(F.col("uploaded_at") < utc(split)))
    source = latest_rows(lines.where(F.col("uploaded_at") >= utc(split)))
    result = upsert(target, source, ["sk"], ORDER_ATTRS)
    work = new_workspace(spark, "orders-upsert")
    tables.publish(target.select("sk", *ORDER_ATTRS), f"{work}/orders")
    tables.publish(result, f"{work}/orders")
    return tables.read_current(spark, f"{work}/orders")


def current_items(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every order item, as a replacing table reads after merging."""
    return current(spark, root, "retail_order_items")


# ---------------------------------------------------------------------------
# Incremental revenue rollup


def item_contributions(added: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Signed per-product contributions of new item versions: each adds itself and retracts the one it replaces.

    ``added`` has the new versions; what they replace is among them or the latest of the
    ``stored`` ones. Returns (batch_id, batch_date, sk, product, _amount, _gross, _discount, _sign) rows.
    """
    versions = added.withColumn("_new", F.lit(True))
    if stored is not None:
        touched = stored.join(added.select("sk").distinct(), "sk", "left_semi")
        versions = versions.unionByName(latest_rows(touched).withColumn("_new", F.lit(False)))
    by_key = Window.partitionBy("sk").orderBy("uploaded_at")
    terms = ("product", "_amount", "_gross", "_discount")
    chained = aggregates.revenue_terms(versions).select(
        "sk", "uploaded_at", "_new", F.struct(*terms).alias("_now"), F.lag(F.struct(*terms)).over(by_key).alias("_prev")
    )
    signed = F.array(
        F.struct(F.col("_now").alias("t"), F.lit(1).alias("s")), F.struct(F.col("_prev").alias("t"), F.lit(-1).alias("s"))
    )
    both = chained.where("_new").select("sk", F.col("uploaded_at").alias("batch_id"), F.explode(signed).alias("_c"))
    return both.where(F.col("_c.t").isNotNull()).select(
        "batch_id", utc_date("batch_id").alias("batch_date"), "sk", *[F.col(f"_c.t.{c}").alias(c) for c in terms],
        F.col("_c.s").alias("_sign"),
    )


def fold_loads(spark: SparkSession, lines: DataFrame, folder: str) -> None:
    """Fold the item lines of one or more loads into the rollup at ``folder``, in any grouping of the loads.

    ``versions`` keeps the item versions applied so far, so a replayed load has nothing new to
    add. Its deltas per batch and product go to ``ledger`` first: if the run ends between the two
    writes, its repetition adds the same ledger rows again, and readers take equal rows once.
    ``items`` tells apart equal deltas of different items.
    """
    path = f"{folder}/versions"
    stored = spark.read.parquet(path) if storage.exists(spark, f"{path}/_SUCCESS") else None
    added = materialize(change_versions(lines, ["sk"], attributes("retail_order_items"), history=stored), "item-versions")
    items = F.sum(F.xxhash64("sk", "_sign").cast("decimal(38,0)")).alias("items")
    deltas = aggregates.sum_terms(item_contributions(added, stored), ["batch_date", "batch_id", "product"], F.col("_sign"), [items])
    deltas.write.mode("append").parquet(f"{folder}/ledger")
    added.write.mode("append").parquet(path)


def rollup_summary(spark: SparkSession, folder: str, products: DataFrame) -> DataFrame:
    """Summary per product bk of the rollup at ``folder``; ids whose three sums are zero have no row.

    The ledger is keyed by product sk, so a product whose bk changes simply moves its
    totals to the new id when the summary is rebuilt from the ledger.
    """
    per_product = spark.read.parquet(f"{folder}/ledger").distinct().groupBy("product").agg(
        F.sum("ordered_amount").alias("ordered_amount"),
        F.sum("earned_total").cast("decimal(38,2)").alias("earned_total"),
        F.sum("discount_total").cast("decimal(38,4)").alias("discount_total"),
    )
    summary = aggregates.revenue_by_product_key(per_product, products)
    nonzero = (F.col("ordered_amount") != 0) | (F.col("earned_total") != 0) | (F.col("discount_total") != 0)
    return summary.where(nonzero)


def revenue_rollup_report(spark: SparkSession, root: str) -> DataFrame:
    """Fold every load's item changes into the revenue summary (replaying a batch changes nothing)."""
    folder = new_workspace(spark, "revenue-rollup")
    fold_loads(spark, raw(spark, root, "retail_order_items"), folder)
    return rollup_summary(spark, folder, current(spark, root, "retail_products", "bk"))


def item_sums_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Every item line as a partial row keyed by product, merged as an additive summary."""
    items = raw(spark, root, "retail_order_items")
    merged = aggregates.merge_sums(
        items,
        ["product"],
        {
            "amount_total": F.coalesce(F.col("amount").cast("bigint"), F.lit(0)),
            "gross_total": F.coalesce(F.col("price") * F.col("amount"), F.lit(0)).cast("decimal(38,2)"),
        },
    )
    return merged.select("product", F.col("amount_total").cast("bigint"), F.col("gross_total").cast("decimal(38,2)"))


# ---------------------------------------------------------------------------
# Keys


def new_client_names(clients: DataFrame) -> DataFrame:
    """Distinct trimmed client names with the earliest load carrying each."""
    name = F.regexp_replace(F.col("bk"), r"^\s+|\s+$", "")
    named = clients.select(name.alias("bk"), "uploaded_at").where(F.col("bk").isNotNull() & (F.col("bk") != ""))
    return named.groupBy("bk").agg(F.min("uploaded_at").alias("arrival"))


def client_keys(spark: SparkSession, root: str, last_key: int = 0) -> DataFrame:
    """Dense surrogate keys for new client names, continuing after ``last_key``, in arrival order."""
    names = new_client_names(raw(spark, root, "retail_clients"))
    keyed = assign_dense_keys(names, ["arrival", "bk"], start_after=last_key)
    return keyed.select("bk", "new_sk")


# ---------------------------------------------------------------------------
# Marts over the current star


def client_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per client: current orders, their items, gross value and first order time.

    Items are collapsed per order and orders per client before any join, so the
    skewed client and product keys only ever meet partial aggregates.
    """
    clients = raw(spark, root, "retail_clients").select(F.col("sk").alias("client")).distinct()
    orders = current(spark, root, "retail_orders", "client", "created_at").select(
        F.col("sk").alias("order_id"), "client", parse_iso_timestamp("created_at").alias("created_ts")
    )
    items = current(spark, root, "retail_order_items", "order_id", "amount", "price")
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum(F.col("price") * F.col("amount")).cast("decimal(38,2)").alias("_gross"),
    )
    per_client = (
        orders.where(F.col("client").isNotNull())
        .join(per_order, "order_id", "left")
        .groupBy("client")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("_items").alias("items"),
            F.sum("_gross").alias("gross"),
            F.min("created_ts").alias("first_order_at"),
        )
    )
    out = clients.join(per_client, "client", "left")
    return out.select(
        "client",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("gross", F.lit(0)).cast("decimal(38,2)").alias("gross"),
        "first_order_at",
    )


def first_orders(spark: SparkSession, root: str) -> DataFrame:
    """Each client's earliest current order or orders (ties kept)."""
    orders = current(spark, root, "retail_orders", "client", "created_at").withColumn("created_ts", parse_iso_timestamp("created_at"))
    return first_rows(orders, ["client"], "created_ts").select("client", "sk", "created_ts")


def category_roots(categories: DataFrame) -> DataFrame:
    """Category sk -> root sk of its chain (last existing category; NULL for a repeat)."""
    paths = hierarchy.resolve_paths(categories)
    return paths.select(F.col("sk").alias("category"), "root_sk")


def root_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Items, units and gross of current items rolled up to root categories."""
    items = current(spark, root, "retail_order_items", "product", "amount", "price")
    products = current(spark, root, "retail_products", "category").select(F.col("sk").alias("product"), "category")
    categories = current(spark, root, "retail_categories", "bk", "category")
    per_product = items.groupBy("product").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum("amount").alias("_units"),
        F.sum(F.col("price") * F.col("amount")).cast("decimal(38,2)").alias("_gross"),
    )
    roots = category_roots(categories)
    placed = per_product.join(products, "product", "left").join(roots, "category", "left")
    per_root = placed.groupBy("root_sk").agg(
        F.sum("_items").alias("items"), F.sum("_units").alias("units"), F.sum("_gross").alias("gross")
    )
    labels = categories.select(F.col("sk").alias("root_sk"), F.col("bk").alias("root_bk"))
    out = per_root.join(labels, "root_sk", "left")
    return out.select(
        F.col("root_sk").cast("bigint"),
        "root_bk",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("gross", F.lit(0)).cast("decimal(38,2)").alias("gross"),
    )


def leaf_categories(spark: SparkSession, root: str) -> DataFrame:
    """Current categories that are no category's parent."""
    return hierarchy.leaves(current(spark, root, "retail_categories", "bk", "category")).select("sk", "bk")


def category_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each current category's chain to its root: root, depth, path and a broken flag."""
    return hierarchy.resolve_paths(current(spark, root, "retail_categories", "bk", "category"))


# ---------------------------------------------------------------------------
# Validated star load


def star_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every current row breaking a not-null, unique, reference, check or width rule."""
    return quality.violations(current_star(spark, root, stored=True))


def star_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Current child rows whose reference matches no current parent key."""
    return quality.foreign_key_orphans(current_star(spark, root, stored=True))


def load_star(
    spark: SparkSession,
    raw_root: str,
    target: str,
    table_names: Sequence[str] = RETAIL_TABLES,
    statements: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
    misfits: Callable[[Mapping[str, DataFrame]], DataFrame] | None = None,
) -> DataFrame:
    """Validate the current image of the star and upsert it, all tables at once, only when clean.

    ``statements`` optionally maps a table to the transform that loads it (its load
    statement); ``target`` is the target schema's folder. ``misfits``, such as ``star.misfits``, lists values
    that do not fit their declared type, given the tables by name; any such value stops the load too.
    The image is stored once, checked there and then published: readers of the target see the old star or the
    new one, never a mix. Returns the violation report. Raises :class:`~tidewater.operators.quality.QualityError` before writing
    anything when a rule is broken or a table's loaded rows do not reconcile with
    its source lines.
    """
    statements = statements or {}
    images = current_star(spark, raw_root, table_names)
    sources = {name: statements.get(name, lambda x: x)(df) for name, df in images.items()}
    sources = run_parallel({name: (lambda df=df, name=name: materialize(df, name)) for name, df in sources.items()})
    report = quality.violation_counts(spark, quality.violations(sources), list(table_names))
    rows = [(r["table_name"], r["rule"], int(r["violations"])) for r in report.collect()]
    report = spark.createDataFrame(rows, "table_name string, rule string, violations bigint")
    if any(n for _, _, n in rows):
        raise quality.QualityError(rows)
    if misfits is not None:
        found = misfits(sources).groupBy("table_name").count().collect()
        if found:
            raise quality.QualityError([(name, "type", n) for name, n in found])

    def reconcile(name: str) -> None:
        lines, loaded = raw(spark, raw_root, name).select("sk").distinct().count(), sources[name].count()
        if lines != loaded:
            raise quality.QualityError([(name, "row_count", abs(lines - loaded))])

    run_parallel({name: (lambda name=name: reconcile(name)) for name in table_names})
    merged = {}
    for name in [t for t in LOAD_ORDER if t in table_names]:
        existing = tables.read_current(spark, f"{target}/{name}")
        attrs = [c for c in sources[name].columns if c != "sk"]
        merged[name] = sources[name] if existing is None else upsert(existing, sources[name], ["sk"], attrs).drop("action")
    tables.publish_together(merged, target)
    return report


def star_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts per table and rule of a validated load (which refuses to publish when dirty)."""
    target = new_workspace(spark, "star")
    try:
        return load_star(spark, root, target)
    except quality.QualityError as err:
        rows = [r for r in err.report]
        return spark.createDataFrame(rows, "table_name string, rule string, violations bigint")


# ---------------------------------------------------------------------------
# Load diagnostics


def raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five raw retail tables by name."""
    return {name: raw(spark, root, name) for name in RETAIL_TABLES}


def raw_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines, keyed lines and distinct keys of each raw retail table."""
    return aggregates.row_counts(raw_tables(spark, root))


def raw_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of loads and the first and last load time of each raw retail table."""
    return aggregates.load_summary(raw_tables(spark, root))


def load_line_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each load's line count against the distinct keys it delivered, per table."""
    return aggregates.load_reconciliation(raw_tables(spark, root))


def repeated_item_lines(spark: SparkSession, root: str) -> DataFrame:
    """Item keys delivered more than once within one load."""
    return aggregates.duplicate_keys(raw(spark, root, "retail_order_items"), ["sk", "uploaded_at"])


def orders_sharing_bk(spark: SparkSession, root: str) -> DataFrame:
    """Current orders whose business key is also carried by another current order."""
    return aggregates.duplicate_rows(current(spark, root, "retail_orders"), ["bk"])


# ---------------------------------------------------------------------------
# Table lifecycle


def read_csv_mixed_headers(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder of CSV files, some written with a header and some without, by position.

    Lines repeating the header names are dropped; the rest are cast to ``schema``.
    """
    from pyspark.sql.types import StringType, StructField, StructType, TimestampType

    text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    opts = csv_options(header=False)
    df = spark.read.schema(text).options(**opts).csv(path)
    is_header = F.lit(True)
    for f in schema.fields:
        is_header = is_header & F.col(f.name).eqNullSafe(F.lit(f.name))
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, TimestampType):
            cols.append(F.try_to_timestamp(F.col(f.name), F.lit(CSV_TIMESTAMP_FORMAT)).alias(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.where(~is_header).select(*cols)


def products_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Export current products as headed CSV, append them again without a header, read back."""
    products = current(spark, root, "retail_products").drop("uploaded_at")
    path = f"{new_workspace(spark, 'csv-export')}/products"
    tables.write_csv(products, path, mode="overwrite", header=True)
    tables.write_csv(products, path, mode="append", header=False)
    return read_csv_mixed_headers(spark, path, products.schema)


def last_load(df: DataFrame, stamp: str = "uploaded_at") -> DataFrame:
    """Lines of the latest load (greatest load stamp)."""
    latest = df.agg(F.max(stamp).alias("_last"))
    return df.join(F.broadcast(latest), F.col(stamp) == F.col("_last"), "left_semi")


def orders_truncate_reload(spark: SparkSession, root: str, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Empty the raw orders table (schema kept), then reload the last load's lines stamped ``as_of``."""
    lines = raw(spark, root, "retail_orders")
    table = f"{new_workspace(spark, 'raw-orders')}/orders"
    tables.publish(lines, table)
    before = tables.read_current(spark, table).schema
    tables.truncate(spark, table)
    if tables.read_current(spark, table).schema != before:
        raise RuntimeError("truncation changed the table's schema")
    tables.reload(last_load(lines), table, "uploaded_at", utc(as_of))
    return tables.read_current(spark, table)


def items_amount_widened(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the stored items table with amount widened from int to bigint."""
    table = f"{new_workspace(spark, 'items')}/items"
    tables.publish(raw(spark, root, "retail_order_items"), table)
    tables.retype(spark, table, "amount", "bigint")
    return tables.read_current(spark, table)


# ---------------------------------------------------------------------------
# Expected results of several jobs above, stated in DuckDB SQL.
# Each runs over the raw tables registered as views under their own names.

ORDER_FINGERPRINT_SQL = r"""
WITH lines AS (SELECT DISTINCT sk, bk, client, created_at, closed_at, uploaded_at FROM retail_orders),
enc AS (
  SELECT sk, uploaded_at, list_transform([CAST(sk AS VARCHAR), bk, CAST(client AS VARCHAR), created_at, closed_at],
    lambda x: CASE WHEN x IS NULL THEN 'N;' ELSE 'V' || length(x) || ':' || x || ';' END) AS parts
  FROM lines)
SELECT sk, uploaded_at, md5(array_to_string(parts, '')) AS fingerprint FROM enc
"""

ORDER_INSTANTS_SQL = r"""
WITH lines AS (SELECT DISTINCT sk, created_at, closed_at, uploaded_at FROM retail_orders)
SELECT sk, uploaded_at,
  CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
    THEN try_cast(CASE WHEN regexp_matches(created_at, '(Z|[+-]\d{2}:\d{2})$') THEN created_at ELSE created_at || 'Z' END AS TIMESTAMPTZ) END AS created_ts,
  CASE WHEN regexp_matches(closed_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
    THEN try_cast(CASE WHEN regexp_matches(closed_at, '(Z|[+-]\d{2}:\d{2})$') THEN closed_at ELSE closed_at || 'Z' END AS TIMESTAMPTZ) END AS closed_ts
FROM lines
"""

SERVICE_MONTHS_SQL = r"""
WITH p AS (SELECT * FROM retail_products QUALIFY row_number() OVER (PARTITION BY sk ORDER BY uploaded_at DESC) = 1)
SELECT sk, service_time,
  CASE WHEN regexp_matches(lower(trim(service_time)), '^[0-9]+ years?$')
    THEN CAST(12 * CAST(regexp_extract(lower(trim(service_time)), '^([0-9]+)', 1) AS BIGINT) AS INTEGER) END AS months
FROM p
"""

ITEMS_WITH_DEFAULTS_SQL = r"""
SELECT DISTINCT sk, bk, order_id, product, amount, price, CAST(COALESCE(discount, 0) AS DECIMAL(4,2)) AS discount, uploaded_at
FROM retail_order_items
"""

PRODUCT_REVENUE_SQL = r"""
WITH items AS (SELECT * FROM retail_order_items QUALIFY row_number() OVER (PARTITION BY sk ORDER BY uploaded_at DESC) = 1),
products AS (SELECT * FROM retail_products QUALIFY row_number() OVER (PARTITION BY sk ORDER BY uploaded_at DESC) = 1)
SELECT CASE WHEN p.sk IS NULL THEN '' ELSE p.bk END AS id,
  CAST(COALESCE(SUM(i.amount), 0) AS BIGINT) AS ordered_amount,
  CAST(COALESCE(SUM(i.price * i.amount), 0) AS DECIMAL(38,2)) AS earned_total,
  CAST(COALESCE(SUM(i.price * i.amount * i.discount), 0) AS DECIMAL(38,4)) AS discount_total
FROM items i LEFT JOIN products p ON p.sk = i.product
GROUP BY 1
"""

WAREHOUSE_MART_SQL = r"""
WITH valid AS (SELECT * FROM retail_order_items WHERE amount > 0 AND price > 0 AND COALESCE(discount, 0) >= 0),
items AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY sk ORDER BY uploaded_at DESC) = 1),
products AS (SELECT * FROM retail_products QUALIFY row_number() OVER (PARTITION BY sk ORDER BY uploaded_at DESC) = 1)
SELECT CASE WHEN p.sk IS NULL THEN '' ELSE p.bk END AS id,
  CAST(COALESCE(SUM(i.amount), 0) AS BIGINT) AS ordered_amount,
  CAST(COALESCE(SUM(i.price * i.amount), 0) AS DECIMAL(38,2)) AS earned_total,
  CAST(COALESCE(SUM(i.price * i.amount * i.discount), 0) AS DECIMAL(38,4)) AS discount_total
FROM items i LEFT JOIN products p ON p.sk = i.product
GROUP BY 1
"""

REVENUE_ROLLUP_SQL = r"""
SELECT * FROM (""" + PRODUCT_REVENUE_SQL + r""") r
WHERE ordered_amount <> 0 OR earned_total <> 0 OR discount_total <> 0
"""

ITEM_SUMS_SQL = r"""
SELECT product, CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS amount_total,
  CAST(COALESCE(SUM(price * amount), 0) AS DECIMAL(38,2)) AS gross_total
FROM retail_order_items GROUP BY product
HAVING COALESCE(SUM(amount), 0) <> 0 OR COALESCE(SUM(price * amount), 0) <> 0
"""

CURRENT_ITEMS_SQL = r"""
SELECT * FROM retail_order_items QUALIFY row_number() OVER (PARTITION BY sk ORDER BY uploaded_at DESC) = 1
"""

ORDERS_VERSIONS_SQL = r"""
WITH lines AS (SELECT DISTINCT sk, bk, client, created_at, closed_at, uploaded_at FROM retail_orders),
marked AS (
  SELECT *, row_number() OVER w AS rn, lag(bk) OVER w AS p1, lag(client) OVER w AS p2,
    lag(created_at) OVER w AS p3, lag(closed_at) OVER w AS p4
  FROM lines WINDOW w AS (PARTITION BY sk ORDER BY uploaded_at))
SELECT sk, bk, client, created_at, closed_at, uploaded_at FROM marked
WHERE rn = 1 OR bk IS DISTINCT FROM p1 OR client IS DISTINCT FROM p2 OR created_at IS DISTINCT FROM p3
   OR closed_at IS DISTINCT FROM p4
"""

ORDERS_INTERVALS_SQL = r"""
WITH v AS (""" + ORDERS_VERSIONS_SQL + r""")
SELECT sk, bk, client, created_at, closed_at, uploaded_at AS valid_from,
  lead(uploaded_at) OVER (PARTITION BY sk ORDER BY uploaded_at) AS valid_to,
  lead(uploaded_at) OVER (PARTITION BY sk ORDER BY uploaded_at) IS NULL AS is_current
FROM v
"""

ORDERS_AS_OF_SQL = r"""
SELECT * FROM retail_orders WHERE uploaded_at <= TIMESTAMPTZ '2026-06-15 12:00:00+00'
QUALIFY row_number() OVER (PARTITION BY sk ORDER BY uploaded_at DESC) = 1
"""

ORDERS_UPSERT_SQL = r"""
WITH t AS (SELECT * FROM retail_orders WHERE uploaded_at < TIMESTAMPTZ '2026-06-16 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY sk ORDER BY uploaded_at DESC) = 1),
s AS (SELECT * FROM retail_orders WHERE uploaded_at >= TIMESTAMPTZ '2026-06-16 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY sk ORDER BY uploaded_at DESC) = 1),
j AS (
  SELECT COALESCE(s.sk, t.sk) AS sk, t.sk IS NOT NULL AS in_t, s.sk IS NOT NULL AS in_s,
    t.bk AS tb, t.client AS tc, t.created_at AS tca, t.closed_at AS tcl,
    s.bk AS sb, s.client AS sc, s.created_at AS sca, s.closed_at AS scl
  FROM t FULL OUTER JOIN s ON t.sk = s.sk),
a AS (
  SELECT *, CASE WHEN NOT in_t THEN 'insert' WHEN NOT in_s THEN 'kept'
    WHEN tb IS DISTINCT FROM sb OR tc IS DISTINCT FROM sc OR tca IS DISTINCT FROM sca OR tcl IS DISTINCT FROM scl
    THEN 'update' ELSE 'unchanged' END AS action
  FROM j)
SELECT sk,
  CASE WHEN action IN ('insert', 'update') THEN sb ELSE tb END AS bk,
  CASE WHEN action IN ('insert', 'update') THEN sc ELSE tc END AS client,
  CASE WHEN action IN ('insert', 'update') THEN sca ELSE tca END AS created_at,
  CASE WHEN action IN ('insert', 'update') THEN scl ELSE tcl END AS closed_at,
  action
FROM a
"""

CLIENT_KEYS_SQL = r"""
WITH n AS (SELECT regexp_replace(bk, '^\s+|\s+$', '', 'g') AS bk, uploaded_at FROM retail_clients),
a AS (SELECT bk, min(uploaded_at) AS arrival FROM n WHERE bk IS NOT NULL AND bk <> '' GROUP BY bk)
SELECT bk, CAST(row_number() OVER (ORDER BY arrival, bk) AS BIGINT) AS new_sk FROM a
"""

_PARSED_CREATED = r"""CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
    THEN try_cast(CASE WHEN regexp_matches(created_at, '(Z|[+-]\d{2}:\d{2})$') THEN created_at ELSE created_at || 'Z' END AS TIMESTAMPTZ) END"""

CLIENT_SUMMARY_SQL = r"""
WITH c AS (SELECT * FROM retail_clients QUALIFY row_number() OVER (PARTITION BY sk ORDER BY uploaded_at DESC) = 1),
o AS (SELECT * FROM retail_orders QUALIFY row_number() OVER (PARTITION BY sk ORDER BY uploaded_at DESC) = 1),
i AS (SELECT * FROM retail_order_items QUALIFY row_number() OVER (PARTITION BY sk ORDER BY uploaded_at DESC) = 1),
po AS (SELECT sk, client, """ + _PARSED_CREATED + r""" AS cts FROM o WHERE client IS NOT NULL),
agg AS (
  SELECT po.client, count(DISTINCT po.sk) AS orders, count(i.sk) AS items, sum(i.price * i.amount) AS gross, min(po.cts) AS first_order_at
  FROM po LEFT JOIN i ON i.order_id = po.sk GROUP BY po.client)
SELECT c.sk AS client, CAST(COALESCE(agg.orders, 0) AS BIGINT) AS orders, CAST(COALESCE(agg.items, 0) AS BIGINT) AS items,
  CAST(COALESCE(agg.gross, 0) AS DECIMAL(38,2)) AS gross, agg.first_order_at
FROM c LEFT JOIN agg ON agg.client = c.sk
"""

FIRST_ORDERS_SQL = r"""
WITH o AS (SELECT * FROM retail_orders QUALIFY row_number() OVER (PARTITION BY sk ORDER BY uploaded_at DESC) = 1),
f AS (SELECT client, sk, """ + _PARSED_CREATED + r""" AS created_ts FROM o)
SELECT client, sk, created_ts FROM f WHERE client IS NOT NULL AND created_ts IS NOT NULL
QUALIFY created_ts = min(created_ts) OVER (PARTITION BY client)
"""

_CATEGORY_WALK = r"""
cat AS (SELECT * FROM retail_categories QUALIFY row_number() OVER (PARTITION BY sk ORDER BY uploaded_at DESC) = 1),
walk AS (
  SELECT sk AS start, sk AS node, category AS parent, [sk] AS seen, [bk] AS labels FROM cat
  UNION ALL
  SELECT w.start, c.sk, c.category, list_append(w.seen, c.sk), list_append(w.labels, c.bk)
  FROM walk w JOIN cat c ON c.sk = w.parent WHERE NOT list_contains(w.seen, c.sk)),
ends AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY len(seen) DESC) = 1),
chains AS (
  SELECT e.start AS sk, e.node, e.seen, e.labels,
    e.parent IS NULL AS at_root,
    e.parent IS NOT NULL AND list_contains(e.seen, e.parent) AS cycle
  FROM ends e)
"""

CATEGORY_PATHS_SQL = r"""
WITH RECURSIVE """ + _CATEGORY_WALK + r"""
SELECT sk,
  CASE WHEN cycle THEN NULL ELSE node END AS root_sk,
  CASE WHEN cycle THEN NULL ELSE CAST(len(seen) AS INTEGER) END AS depth,
  CASE WHEN cycle THEN NULL ELSE NULLIF(array_to_string(list_filter(list_reverse(labels), lambda x: x IS NOT NULL), ' > '), '') END AS path,
  NOT at_root AS broken
FROM chains
"""

CATEGORY_REVENUE_SQL = r"""
WITH RECURSIVE """ + _CATEGORY_WALK + r""",
roots AS (SELECT sk AS category, CASE WHEN cycle THEN NULL ELSE node END AS root_sk FROM chains),
i AS (SELECT * FROM retail_order_items QUALIFY row_number() OVER (PARTITION BY sk ORDER BY uploaded_at DESC) = 1),
p AS (SELECT * FROM retail_products QUALIFY row_number() OVER (PARTITION BY sk ORDER BY uploaded_at DESC) = 1),
placed AS (SELECT i.*, r.root_sk FROM i LEFT JOIN p ON p.sk = i.product LEFT JOIN roots r ON r.category = p.category)
SELECT placed.root_sk, cat.bk AS root_bk, CAST(count(*) AS BIGINT) AS items,
  CAST(COALESCE(sum(amount), 0) AS BIGINT) AS units, CAST(COALESCE(sum(price * amount), 0) AS DECIMAL(38,2)) AS gross
FROM placed LEFT JOIN cat ON cat.sk = placed.root_sk
GROUP BY placed.root_sk, cat.bk
"""

LEAF_CATEGORIES_SQL = r"""
WITH cat AS (SELECT * FROM retail_categories QUALIFY row_number() OVER (PARTITION BY sk ORDER BY uploaded_at DESC) = 1)
SELECT sk, bk FROM cat c WHERE NOT EXISTS (SELECT 1 FROM cat d WHERE d.category = c.sk)
"""

ROW_COUNTS_SQL = r"""
SELECT 'retail_categories' AS table_name, count(*) AS total_rows, count(sk) AS key_count, count(DISTINCT sk) AS distinct_keys FROM retail_categories
UNION ALL SELECT 'retail_clients', count(*), count(sk), count(DISTINCT sk) FROM retail_clients
UNION ALL SELECT 'retail_products', count(*), count(sk), count(DISTINCT sk) FROM retail_products
UNION ALL SELECT 'retail_orders', count(*), count(sk), count(DISTINCT sk) FROM retail_orders
UNION ALL SELECT 'retail_order_items', count(*), count(sk), count(DISTINCT sk) FROM retail_order_items
"""

LOAD_SUMMARY_SQL = r"""
SELECT 'retail_categories' AS table_name, count(DISTINCT uploaded_at) AS loads, min(uploaded_at) AS first_load, max(uploaded_at) AS last_load FROM retail_categories
UNION ALL SELECT 'retail_clients', count(DISTINCT uploaded_at), min(uploaded_at), max(uploaded_at) FROM retail_clients
UNION ALL SELECT 'retail_products', count(DISTINCT uploaded_at), min(uploaded_at), max(uploaded_at) FROM retail_products
UNION ALL SELECT 'retail_orders', count(DISTINCT uploaded_at), min(uploaded_at), max(uploaded_at) FROM retail_orders
UNION ALL SELECT 'retail_order_items', count(DISTINCT uploaded_at), min(uploaded_at), max(uploaded_at) FROM retail_order_items
"""

LOAD_RECONCILIATION_SQL = r"""
WITH l AS (
  SELECT 'retail_categories' AS table_name, uploaded_at, count(*) AS lines, count(DISTINCT sk) AS distinct_keys FROM retail_categories GROUP BY uploaded_at
  UNION ALL SELECT 'retail_clients', uploaded_at, count(*), count(DISTINCT sk) FROM retail_clients GROUP BY uploaded_at
  UNION ALL SELECT 'retail_products', uploaded_at, count(*), count(DISTINCT sk) FROM retail_products GROUP BY uploaded_at
  UNION ALL SELECT 'retail_orders', uploaded_at, count(*), count(DISTINCT sk) FROM retail_orders GROUP BY uploaded_at
  UNION ALL SELECT 'retail_order_items', uploaded_at, count(*), count(DISTINCT sk) FROM retail_order_items GROUP BY uploaded_at)
SELECT table_name, uploaded_at, lines, distinct_keys, CASE WHEN lines = distinct_keys THEN 'ok' ELSE 'mismatch' END AS status FROM l
"""

REPEATED_ITEM_LINES_SQL = r"""
SELECT sk, uploaded_at, count(*) AS copies FROM retail_order_items GROUP BY sk, uploaded_at HAVING count(*) > 1
"""

ORDERS_SHARING_BK_SQL = r"""
WITH o AS (SELECT * FROM retail_orders QUALIFY row_number() OVER (PARTITION BY sk ORDER BY uploaded_at DESC) = 1)
SELECT * FROM o WHERE bk IS NOT NULL QUALIFY count(*) OVER (PARTITION BY bk) > 1
"""

PRODUCTS_CSV_SQL = r"""
WITH p AS (SELECT * FROM retail_products QUALIFY row_number() OVER (PARTITION BY sk ORDER BY uploaded_at DESC) = 1)
SELECT sk, NULLIF(bk, '') AS bk, category, NULLIF(description, '') AS description, NULLIF(service_time, '') AS service_time FROM p
UNION ALL
SELECT sk, NULLIF(bk, '') AS bk, category, NULLIF(description, '') AS description, NULLIF(service_time, '') AS service_time FROM p
"""

TRUNCATE_RELOAD_SQL = r"""
SELECT sk, bk, client, created_at, closed_at, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS uploaded_at
FROM retail_orders WHERE uploaded_at = (SELECT max(uploaded_at) FROM retail_orders)
"""

AMOUNT_WIDENED_SQL = r"""
SELECT sk, bk, order_id, product, CAST(amount AS BIGINT) AS amount, price, discount, uploaded_at FROM retail_order_items
"""

_CURRENT = "SELECT * FROM {t} QUALIFY row_number() OVER (PARTITION BY sk ORDER BY uploaded_at DESC) = 1"

STAR_ORPHANS_SQL = r"""
WITH cat AS (""" + _CURRENT.format(t="retail_categories") + r"""),
cl AS (""" + _CURRENT.format(t="retail_clients") + r"""),
p AS (""" + _CURRENT.format(t="retail_products") + r"""),
o AS (""" + _CURRENT.format(t="retail_orders") + r"""),
i AS (""" + _CURRENT.format(t="retail_order_items") + r""")
SELECT 'retail_categories' AS child_table, 'category' AS fk_column, sk, category AS missing_value FROM cat
  WHERE category IS NOT NULL AND category NOT IN (SELECT sk FROM cat)
UNION ALL SELECT 'retail_products', 'category', sk, category FROM p WHERE category IS NOT NULL AND category NOT IN (SELECT sk FROM cat)
UNION ALL SELECT 'retail_orders', 'client', sk, client FROM o WHERE client IS NOT NULL AND client NOT IN (SELECT sk FROM cl)
UNION ALL SELECT 'retail_order_items', 'order_id', sk, order_id FROM i WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT sk FROM o)
UNION ALL SELECT 'retail_order_items', 'product', sk, product FROM i WHERE product IS NOT NULL AND product NOT IN (SELECT sk FROM p)
"""

STAR_VIOLATIONS_SQL = r"""
WITH cat AS (""" + _CURRENT.format(t="retail_categories") + r"""),
cl AS (""" + _CURRENT.format(t="retail_clients") + r"""),
p AS (""" + _CURRENT.format(t="retail_products") + r"""),
o AS (""" + _CURRENT.format(t="retail_orders") + r"""),
i AS (""" + _CURRENT.format(t="retail_order_items") + r"""),
v AS (
  SELECT 'retail_categories' AS table_name, sk, 'not_null' AS rule FROM cat WHERE sk IS NULL OR bk IS NULL
  UNION ALL SELECT 'retail_clients', sk, 'not_null' FROM cl WHERE sk IS NULL OR bk IS NULL
  UNION ALL SELECT 'retail_products', sk, 'not_null' FROM p WHERE sk IS NULL OR bk IS NULL OR category IS NULL OR service_time IS NULL
  UNION ALL SELECT 'retail_orders', sk, 'not_null' FROM o WHERE sk IS NULL OR bk IS NULL OR client IS NULL OR created_at IS NULL
  UNION ALL SELECT 'retail_order_items', sk, 'not_null' FROM i WHERE sk IS NULL OR bk IS NULL OR order_id IS NULL OR product IS NULL OR amount IS NULL OR price IS NULL
  UNION ALL SELECT 'retail_clients', sk, 'unique' FROM cl WHERE inn IS NOT NULL QUALIFY count(*) OVER (PARTITION BY inn) > 1
  UNION ALL SELECT 'retail_clients', sk, 'unique' FROM cl WHERE ogrn IS NOT NULL QUALIFY count(*) OVER (PARTITION BY ogrn) > 1
  UNION ALL SELECT 'retail_orders', sk, 'unique' FROM o WHERE bk IS NOT NULL QUALIFY count(*) OVER (PARTITION BY bk) > 1
  UNION ALL SELECT child_table, sk, 'reference' FROM (""" + STAR_ORPHANS_SQL + r""")
  UNION ALL SELECT 'retail_order_items', sk, 'check' FROM i
    WHERE amount <= 0 OR price <= 0 OR COALESCE(discount, 0) < 0 OR COALESCE(discount, 0) >= 1
  UNION ALL SELECT 'retail_clients', sk, 'width' FROM cl WHERE length(inn) > 12 OR length(ogrn) > 15)
SELECT DISTINCT table_name, sk, rule FROM v
"""

STAR_REPORT_SQL = r"""
WITH v AS (""" + STAR_VIOLATIONS_SQL + r"""),
grid AS (
  SELECT t.table_name, r.rule FROM
    (VALUES ('retail_categories'), ('retail_clients'), ('retail_products'), ('retail_orders'), ('retail_order_items')) t(table_name),
    (VALUES ('not_null'), ('unique'), ('reference'), ('check'), ('width')) r(rule))
SELECT g.table_name, g.rule, CAST(count(v.rule) AS BIGINT) AS violations
FROM grid g LEFT JOIN v ON v.table_name = g.table_name AND v.rule = g.rule
GROUP BY g.table_name, g.rule
"""

CLIENT_MOVES_SQL = r"""
WITH v AS (""" + ORDERS_VERSIONS_SQL + r"""),
c AS (SELECT sk, uploaded_at, lag(client) OVER w AS from_client, client AS to_client, row_number() OVER w AS n
      FROM v WINDOW w AS (PARTITION BY sk ORDER BY uploaded_at))
SELECT sk, uploaded_at, from_client, to_client FROM c WHERE n > 1 AND from_client IS DISTINCT FROM to_client
"""
