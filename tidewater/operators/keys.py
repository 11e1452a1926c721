"""Dense surrogate keys for new rows, numbered in a global order without one-task sorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize


def assign_dense_keys(
    new: DataFrame,
    order_by: Sequence[str],
    start_after: int = 0,
    out: str = "new_sk",
    buckets: int | None = None,
) -> DataFrame:
    """Number the rows of ``new`` start_after+1, start_after+2, ... in ``order_by`` order.

    ``order_by`` must be a total order (end it with a unique column). A global
    ``row_number()`` would pull every row into one task; instead the rows are
    range-partitioned on the ordering, numbered within each range, and shifted by
    the row counts of all earlier ranges. The table of range offsets holds one row
    per range, so broadcasting it is bounded by the number of ranges.
    """
    order_by = list(order_by)
    n = buckets or max(1, int(new.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # One shuffle: contiguous ranges of the ordering, each sorted in its own task.
    ranged = new.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    # monotonically_increasing_id() is (partition index << 33) + position within the task,
    # so both the range and the position come out of it without another shuffle.
    ranged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    ranged = ranged.withColumn("_range", F.shiftright(F.col("_mid"), 33))
    ranged = ranged.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_range"), 33) + 1)
    # Range bounds are sampled anew whenever the plan runs, so sizes and positions must come from one stored run.
    ranged = materialize(ranged, "ranged")
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    # ``offsets`` holds one row per range, a bounded size fixed by ``n``.
    numbered = ranged.join(F.broadcast(offsets), "_range")
    key = F.lit(start_after) + F.coalesce(F.col("_before"), F.lit(0)) + F.col("_pos")
    return numbered.select(*new.columns, key.cast("bigint").alias(out))
