"""Versioned rows: latest per key, state as of a moment, change detection, intervals.

Per-key reductions are written as ``max(struct(order..., rest...))`` aggregates
rather than windows: they aggregate partially before the shuffle, need no sort,
and a key with many versions never has to sit in one task's sort buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.hashing import fingerprint


def latest_rows(
    df: DataFrame,
    keys: Sequence[str] = ("sk",),
    order_by: Sequence[str] = ("uploaded_at",),
    method: str = "aggregate",
) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values, all columns kept.

    ``method="aggregate"`` (the default) reduces ``max(struct(order..., rest...))``
    per key. Spark runs it as a sort-based aggregate with a map-side partial step, so
    every task collapses its own copies and versions of a key before the shuffle: a
    key, or a group of copies, holding a third of all rows still sends one row per
    task. Rows tying on the ordering are told apart by their remaining columns, so the
    result is deterministic for any input.

    ``method="join"`` avoids sorting: the greatest stamp per key is a hash aggregate of
    two narrow columns, the lines are joined back to it with a shuffled hash join on
    the key, and exact copies are dropped afterwards. It is faster when no key is hot,
    but the lines are shuffled by key before copies collapse, and lines tying on key
    and stamp must be copies. Rows with a NULL key drop out of this method.
    """
    keys, order_by = list(keys), list(order_by)
    if method == "join" and len(order_by) == 1:
        stamp = order_by[0]
        marks = df.groupBy(*keys).agg(F.max(stamp).alias("_mark"))
        # No line is later than its key's mark, so ">=" selects exactly the latest lines; unlike
        # "==" it is not turned into a join key, and the join stays on the key the marks are
        # already partitioned by.
        joined = df.join(marks.hint("shuffle_hash"), keys).where(
            (F.col(stamp) >= F.col("_mark")) | F.col("_mark").isNull()
        )
        return joined.select(*df.columns).dropDuplicates()
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def rows_as_of(df: DataFrame, moment: Column, keys: Sequence[str] = ("sk",), stamp: str = "uploaded_at") -> DataFrame:
    """The table as it stood at ``moment``: each key's latest line loaded at or before it."""
    return latest_rows(df.where(F.col(stamp) <= moment), keys, [stamp])


def first_rows(df: DataFrame, keys: Sequence[str], order_col: str | Column, out: str = "_first") -> DataFrame:
    """Rows at each key's least ``order_col`` value, ties all kept.

    NULL keys and NULL times drop out. The minimum is a partial aggregate; joining
    back on (keys, minimum) rather than ranking over a window means a key holding a
    third of all rows is still spread over many tasks by its time values.
    """
    keys = list(keys)
    order = F.col(order_col) if isinstance(order_col, str) else order_col
    base = df.withColumn(out, order).where(F.col(out).isNotNull())
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    least = base.groupBy(*keys).agg(F.min(out).alias(out))
    return base.join(least, keys + [out], "left_semi")


def change_versions(
    lines: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str],
    stamp: str = "uploaded_at",
    history: DataFrame | None = None,
    hash_col: str = "fingerprint",
) -> DataFrame:
    """New versions that an append-only history gains from ``lines``.

    Loads are replayed in ``stamp`` order: a line becomes a version when its key has
    no version yet or its fingerprint (over keys and ``attrs``, NULL distinct from
    every value) differs from the key's latest version. Copies within a load collapse
    to one line. Comparing each line with the previous line of its key gives the same
    answer as replaying loads one by one, because a skipped line always equals the
    latest version. Lines at or before a key's latest stored version are replays and
    add nothing, so re-running the same loads is a no-op.

    Returns the new versions with all columns of ``lines`` plus ``hash_col``.
    """
    keys, attrs = list(keys), list(attrs)
    cols = lines.columns
    staged = lines.dropDuplicates(keys + [stamp]).withColumn(hash_col, fingerprint(lines, keys + attrs))
    staged = staged.withColumn("_seed", F.lit(False))
    if history is not None:
        seed = latest_rows(history.select(*keys, stamp, hash_col), keys, [stamp])
        seed = seed.select(*[F.col(c) if c in keys + [stamp, hash_col] else F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in cols], hash_col).withColumn("_seed", F.lit(True))
        staged = staged.unionByName(seed)
    by_key = Window.partitionBy(*keys).orderBy(F.col(stamp), F.col("_seed").desc())
    everything = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = staged.select(
        "*",
        F.lag(hash_col).over(by_key).alias("_prev"),
        F.max(F.when(F.col("_seed"), F.col(stamp))).over(everything).alias("_mark"),
    )
    fresh = marked.where(
        ~F.col("_seed")
        & (F.col("_mark").isNull() | (F.col(stamp) > F.col("_mark")))
        & (F.col("_prev").isNull() | (F.col("_prev") != F.col(hash_col)))
    )
    return fresh.select(*cols, hash_col)


def validity_intervals(versions: DataFrame, keys: Sequence[str], stamp: str = "uploaded_at") -> DataFrame:
    """valid_from / valid_to / is_current per version; intervals of a key tile time."""
    by_key = Window.partitionBy(*keys).orderBy(stamp)
    out = versions.withColumn("valid_to", F.lead(stamp).over(by_key)).withColumnRenamed(stamp, "valid_from")
    return out.withColumn("is_current", F.col("valid_to").isNull())
