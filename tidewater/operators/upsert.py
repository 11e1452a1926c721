"""Key-based upsert of a source snapshot into a target table, with the action taken."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def changed(old: str, new: str, attrs: Sequence[str]) -> Column:
    """True when any attribute IS DISTINCT FROM its old value (NULL-safe)."""
    cond = F.lit(False)
    for a in attrs:
        cond = cond | ~F.col(f"{old}.{a}").eqNullSafe(F.col(f"{new}.{a}"))
    return cond


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """Insert new keys, overwrite keys whose attributes differ, keep keys absent from the source.

    Returns the upserted table with an ``action`` column: 'insert', 'update',
    'unchanged' or 'kept'. Both sides are expected to hold one row per key.
    """
    keys, attrs = list(keys), list(attrs)
    t = target.select(*keys, *attrs, F.lit(True).alias("_in")).alias("t")
    s = source.select(*keys, *attrs, F.lit(True).alias("_in")).alias("s")
    joined = t.join(s, keys, "full_outer")
    in_t = F.col("t._in").isNotNull()
    in_s = F.col("s._in").isNotNull()
    action = (
        F.when(~in_t, F.lit("insert"))
        .when(~in_s, F.lit("kept"))
        .when(changed("t", "s", attrs), F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    take_source = action.isin("insert", "update")
    out = [F.col(k) for k in keys]
    out += [F.when(take_source, F.col(f"s.{a}")).otherwise(F.col(f"t.{a}")).alias(a) for a in attrs]
    return joined.select(*out, action.alias("action"))
