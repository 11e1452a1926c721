"""Row-level updates and deletes expressed as whole-table transforms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The forward path of an order event's status; 'cancelled' and 'delivered' do not move.
STATUS_STEPS = {"created": "processing", "processing": "shipped", "shipped": "delivered"}


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """UPDATE ... SET col = expr WHERE condition, as one projection."""
    cond = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(cond, expr).otherwise(F.col(c)) for c, expr in assignments.items()})


def advance_status(df: DataFrame, condition: Column, stamp: Column, status: str = "status", ts: str = "ts") -> DataFrame:
    """Move matching rows one step along created > processing > shipped > delivered and restamp them."""
    step = F.create_map(*[F.lit(x) for pair in STATUS_STEPS.items() for x in pair])
    movable = F.col(status).isin(*STATUS_STEPS)
    return update_where(df, condition & movable, {status: step[F.col(status)], ts: stamp})


def delete_latest(df: DataFrame, order_by: Sequence[str], n: int = 1) -> DataFrame:
    """Delete the ``n`` rows greatest in ``order_by`` (NULL never chosen); ties broken by later columns.

    The top-n is found with ``orderBy().limit()``, which Spark runs as a per-task
    top-n followed by a merge of n rows per task, not a global sort.
    """
    order_by = list(order_by)
    candidates = df
    for c in order_by:
        candidates = candidates.where(F.col(c).isNotNull())
    newest = candidates.orderBy(*[F.col(c).desc() for c in order_by]).limit(n)
    newest = newest.select(*[F.col(c).alias(f"_top_{c}") for c in order_by])
    cond = [F.col(c).eqNullSafe(F.col(f"_top_{c}")) for c in order_by]
    cond_all = cond[0]
    for extra in cond[1:]:
        cond_all = cond_all & extra
    return df.join(newest, cond_all, "left_anti")
