"""Grouped summaries: revenue, additive merges, marks, counts and load statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.joins import join_lookup

REVENUE_COLUMNS = ("ordered_amount", "earned_total", "discount_total")


def revenue_terms(items: DataFrame) -> DataFrame:
    """Per item line: amount, gross and discount terms, each 0 when a factor is NULL.

    Decimal products are exact: price(12,2) x amount stays at scale 2 and the
    discount term at scale 4, summed later into decimal(38,2) and decimal(38,4).
    """
    gross = F.col("price") * F.col("amount")
    return items.select(
        "*",
        F.coalesce(F.col("amount").cast("bigint"), F.lit(0)).alias("_amount"),
        F.coalesce(gross, F.lit(0)).cast("decimal(38,2)").alias("_gross"),
        F.coalesce(gross * F.col("discount"), F.lit(0)).cast("decimal(38,4)").alias("_discount"),
    )


def sum_terms(df: DataFrame, keys: Sequence[str], sign: Column | None = None, more: Sequence[Column] = ()) -> DataFrame:
    """Sum the revenue terms per ``keys`` (optionally multiplied by a +1/-1 sign), with ``more`` aggregates."""
    sign = sign if sign is not None else F.lit(1)
    return df.groupBy(*keys).agg(
        F.sum(F.col("_amount") * sign).alias("ordered_amount"),
        F.sum((F.col("_gross") * sign).cast("decimal(38,2)")).cast("decimal(38,2)").alias("earned_total"),
        F.sum((F.col("_discount") * sign).cast("decimal(38,4)")).cast("decimal(38,4)").alias("discount_total"),
        *more,
    )


def revenue_by_product_key(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """Roll per-product-sk sums up to the product business key.

    ``per_product`` has one row per product sk (column ``product``) and the three
    sums; it is already collapsed, so the join to the product dimension moves one
    row per product however skewed the item lines were. Items whose product is
    unknown are filed under ''.
    """
    dim = products.select(F.col("sk").alias("product"), F.col("bk").alias("_bk"), F.lit(True).alias("_known"))
    joined = per_product.join(dim, "product", "left")
    ident = F.when(F.col("_known").isNotNull(), F.col("_bk")).otherwise(F.lit(""))
    return joined.groupBy(ident.alias("id")).agg(
        F.coalesce(F.sum("ordered_amount"), F.lit(0)).cast("bigint").alias("ordered_amount"),
        F.coalesce(F.sum("earned_total"), F.lit(0)).cast("decimal(38,2)").alias("earned_total"),
        F.coalesce(F.sum("discount_total"), F.lit(0)).cast("decimal(38,4)").alias("discount_total"),
    )


def product_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Units, gross and discount totals per product business key over current items.

    The item lines are summed per product sk first (a map-side partial aggregate,
    so a hot product never concentrates in one task), then joined to the products.
    """
    per_product = sum_terms(revenue_terms(items), ["product"])
    return revenue_by_product_key(per_product, products)


def merge_sums(parts: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Collapse partial rows per key into one row of sums; keys whose sums are all zero vanish.

    This is how an additive summary table reads after its merges: the result does
    not depend on how the partial rows were batched.
    """
    aggs = [F.coalesce(F.sum(expr), F.lit(0)).alias(name) for name, expr in measures.items()]
    summed = parts.groupBy(*keys).agg(*aggs)
    nonzero = F.lit(False)
    for name in measures:
        nonzero = nonzero | (F.col(name) != 0)
    return summed.where(nonzero)


def high_water_mark(df: DataFrame, col: str, default: Column) -> DataFrame:
    """One row: the greatest non-NULL ``col`` (or ``default``) and the row count."""
    return df.agg(F.coalesce(F.max(col), default).alias("mark"), F.count(F.lit(1)).alias("rows"))


def row_counts(tables: Mapping[str, DataFrame], key: str = "sk") -> DataFrame:
    """Per table: lines, lines with a non-NULL key, and distinct non-NULL keys."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count(key).alias("key_count"),
            F.countDistinct(key).alias("distinct_keys"),
        ).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return _union(parts)


def load_summary(tables: Mapping[str, DataFrame], stamp: str = "uploaded_at") -> DataFrame:
    """Per table: number of distinct load stamps and the first and last of them."""
    parts = [
        df.agg(
            F.countDistinct(stamp).alias("loads"),
            F.min(stamp).alias("first_load"),
            F.max(stamp).alias("last_load"),
        ).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return _union(parts)


def load_reconciliation(tables: Mapping[str, DataFrame], key: str = "sk", stamp: str = "uploaded_at") -> DataFrame:
    """Per table and load: lines against distinct keys delivered, 'ok' or 'mismatch'."""
    parts = [
        df.groupBy(stamp)
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct(key).alias("distinct_keys"))
        .select(F.lit(name).alias("table_name"), stamp, "lines", "distinct_keys")
        for name, df in tables.items()
    ]
    out = _union(parts)
    return out.withColumn(
        "status", F.when(F.col("lines") == F.col("distinct_keys"), F.lit("ok")).otherwise(F.lit("mismatch"))
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], out: str = "copies") -> DataFrame:
    """GROUP BY keys HAVING count(*) > 1, with the count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1)


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose (non-NULL) key is carried by at least one other row.

    Repeated keys are counted first (a partial aggregate) and joined back with a
    size-checked broadcast, so rows are not shuffled by a key that may be hot.
    """
    keyed = df
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    dups = duplicate_keys(keyed, keys).select(*keys)
    return join_lookup(keyed, dups, list(keys), how="left_semi", store=True).select(*df.columns)


def audit_summary(log: DataFrame) -> DataFrame:
    """Latest log time per (mart, day, row count); reruns with other counts all survive."""
    return log.groupBy("datamart_name", "load_date", "total_rows").agg(F.max("created_at").alias("created_at"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
