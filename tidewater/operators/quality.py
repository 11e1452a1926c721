"""Data-quality gates for a validated star load.

All rules of a table are evaluated in one pass over its rows; reference rules are
anti joins against the parent's keys. The result lists offending rows as
``(table_name, sk, rule)``; :func:`violation_counts` turns that into the report a
load checks before it publishes anything.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.catalog import STAR_RULES, TableRules
from tidewater.session import materialize

RULES = ("not_null", "unique", "reference", "check", "width")


class QualityError(RuntimeError):
    """Raised before publishing when a load breaks any rule."""

    def __init__(self, report: list[tuple[str, str, int]]):
        self.report = report
        broken = ", ".join(f"{t}.{r}={n}" for t, r, n in report if n)
        super().__init__(f"quality rules broken: {broken}")


def item_checks(df: DataFrame) -> Column:
    """amount > 0, price > 0 and discount in [0, 1) with NULL discount read as 0.

    NULL amount or price is left to the not-null rule.
    """
    discount = F.coalesce(F.col("discount"), F.lit(0))
    bad = (F.col("amount") <= 0) | (F.col("price") <= 0) | (discount < 0) | (discount >= 1)
    return F.coalesce(bad, F.lit(False))


def _row_rules(df: DataFrame, rules: TableRules) -> DataFrame:
    """Rows breaking not_null, check or width, found with one projection."""
    cols = [c for c in df.columns if c != rules.load_stamp]
    required = rules.required(cols)
    not_null = F.lit(False)
    for c in required:
        not_null = not_null | F.col(c).isNull()
    flags = [F.when(not_null, F.lit("not_null"))]
    if rules.name == "retail_order_items":
        flags.append(F.when(item_checks(df), F.lit("check")))
    if rules.widths:
        too_wide = F.lit(False)
        for c, width in rules.widths.items():
            too_wide = too_wide | F.coalesce(F.length(c) > width, F.lit(False))
        flags.append(F.when(too_wide, F.lit("width")))
    exploded = df.select(F.col("sk"), F.explode(F.array(*flags)).alias("rule"))
    return exploded.where(F.col("rule").isNotNull())


def clashing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column, value) for every key or unique-column value carried by more than one row.

    All unique columns of all tables are counted in one aggregation, which combines
    map-side, so a value shared by a third of all rows collapses before the shuffle.
    """
    parts = []
    for name, df in tables.items():
        for column in ("sk",) + tuple(STAR_RULES[name].unique):
            parts.append(
                df.where(F.col(column).isNotNull()).select(
                    F.lit(name).alias("table_name"), F.lit(column).alias("column"), F.col(column).cast("string").alias("value")
                )
            )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    counts = out.groupBy("table_name", "column", "value").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > 1).drop("_n")


def _unique_rule(tables: Mapping[str, DataFrame], clashes: DataFrame | None = None) -> DataFrame:
    """Rows whose key or unique column value is shared with another row (NULLs never clash).

    The clashing values are found by one aggregation and stored, so
    the planner knows their size when it joins them back: a small set is broadcast, and
    adaptive execution splits a hot value of a large one.
    """
    if clashes is None:
        clashes = materialize(clashing_values(tables), "clashes")
    parts = []
    for name, df in tables.items():
        for column in ("sk",) + tuple(STAR_RULES[name].unique):
            wanted = clashes.where((F.col("table_name") == name) & (F.col("column") == column)).select(
                F.col("value").alias("_value")
            )
            keyed = df.where(F.col(column).isNotNull()).select("sk", F.col(column).cast("string").alias("_value"))
            parts.append(keyed.join(wanted, "_value", "left_semi").select(F.lit(name).alias("table_name"), "sk"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct().withColumn("rule", F.lit("unique"))


def _references(tables: Mapping[str, DataFrame]) -> list[tuple[str, str, str]]:
    return [
        (name, ref.column, ref.parent)
        for name, rules in STAR_RULES.items()
        if name in tables
        for ref in rules.references
        if ref.parent in tables
    ]


def missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(child_table, fk_column, value) for every non-NULL reference value that has no parent key.

    All references are settled by one aggregation: child values and parent keys are
    tagged with their reference, grouped by (reference, value), and values never seen
    as a parent key remain. The aggregate combines map-side, so a value carried by a
    third of all rows becomes one row per task before the single shuffle.
    """
    parts = []
    for name, column, parent in _references(tables):
        ref = [F.lit(name).alias("child_table"), F.lit(column).alias("fk_column")]
        values = tables[name].where(F.col(column).isNotNull())
        parts.append(values.select(*ref, F.col(column).cast("bigint").alias("value"), F.lit(False).alias("_parent")))
        keys = tables[parent].where(F.col("sk").isNotNull())
        parts.append(keys.select(*ref, F.col("sk").cast("bigint").alias("value"), F.lit(True).alias("_parent")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    seen = out.groupBy("child_table", "fk_column", "value").agg(F.max("_parent").alias("_has_parent"))
    return seen.where(~F.col("_has_parent")).drop("_has_parent")


def foreign_key_orphans(
    tables: Mapping[str, DataFrame], missing: DataFrame | None = None
) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key.

    Columns: child_table, fk_column, sk, missing_value. The missing values of all
    references are found in one job and stored, so the planner
    knows their size when it joins them back to the child rows.
    """
    refs = _references(tables)
    if not refs:
        any_table = next(iter(tables.values()))
        schema = "child_table string, fk_column string, sk bigint, missing_value bigint"
        return any_table.sparkSession.createDataFrame([], schema)
    if missing is None:
        missing = materialize(missing_values(tables), "missing-references")
    parts = []
    for name, column, _parent in refs:
        wanted = missing.where((F.col("child_table") == name) & (F.col("fk_column") == column)).select(
            F.col("value").alias("missing_value")
        )
        child = tables[name].where(F.col(column).isNotNull()).select("sk", F.col(column).cast("bigint").alias("missing_value"))
        orphans = child.join(wanted, "missing_value", "left_semi")
        parts.append(orphans.select(F.lit(name).alias("child_table"), F.lit(column).alias("fk_column"), "sk", "missing_value"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every (table_name, sk, rule) a row of the given current tables breaks."""
    parts = []
    for name, df in tables.items():
        rules = STAR_RULES[name]
        parts.append(_row_rules(df, rules).select(F.lit(name).alias("table_name"), "sk", "rule"))
    # Clashing values and missing references are found together and stored once, so both
    # join-backs read one table whose size the planner knows.
    clash = clashing_values(tables).select(F.lit("unique").alias("kind"), "table_name", "column", "value")
    refs_only = _references(tables)
    lookups = clash
    if refs_only:
        missing = missing_values(tables).select(
            F.lit("reference").alias("kind"), F.col("child_table").alias("table_name"),
            F.col("fk_column").alias("column"), F.col("value").cast("string").alias("value"),
        )
        lookups = clash.unionByName(missing)
    lookups = materialize(lookups, "rule-lookups")
    parts.append(_unique_rule(tables, lookups.where(F.col("kind") == "unique")).select("table_name", "sk", "rule"))
    missing_refs = lookups.where(F.col("kind") == "reference").select(
        F.col("table_name").alias("child_table"), F.col("column").alias("fk_column"), F.col("value").cast("bigint").alias("value")
    )
    refs = foreign_key_orphans(tables, missing_refs).select(
        F.col("child_table").alias("table_name"), "sk", F.lit("reference").alias("rule")
    )
    parts.append(refs)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def violation_counts(spark: SparkSession, found: DataFrame, tables: list[str]) -> DataFrame:
    """Rows breaking each rule per table, every (table, rule) pair present, zeros included."""
    grid = spark.createDataFrame([(t, r) for t in tables for r in RULES], "table_name string, rule string")
    counts = found.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
    return grid.join(counts, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )


def enforce(report: DataFrame) -> None:
    """Raise :class:`QualityError` when any rule has violations (the report is tiny)."""
    rows = [(r["table_name"], r["rule"], int(r["violations"])) for r in report.collect()]
    if any(n for _, _, n in rows):
        raise QualityError(rows)
