"""Groups of rows that are linked, directly or through others, by values they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize


def linked_groups(marks: DataFrame) -> DataFrame:
    """``node`` and ``group_id``, the smallest node it is linked to, for every node of ``marks`` (node, mark).

    Nodes that share a mark are linked. Each turn gives a node the smallest group among its marks
    and then that group's own group, so long chains need few turns. Marks only ever pass on a
    minimum, never a list of their nodes.
    """
    held = materialize(marks.select("node", "mark").distinct(), "marks")
    groups = held.select("node", F.col("node").alias("group_id")).distinct()
    while True:
        lowest = held.join(groups, "node").groupBy("mark").agg(F.min("group_id").alias("low"))
        nearer = held.join(lowest, "mark").groupBy("node").agg(F.min("low").alias("low"))
        further = nearer.select(F.col("node").alias("low"), F.col("low").alias("group_id"))
        moved = nearer.join(further, "low").join(groups.withColumnRenamed("group_id", "before"), "node")
        moved = materialize(moved.select("node", "group_id", "before"), "groups")
        groups = moved.select("node", "group_id")
        if moved.where("group_id <> before").isEmpty():
            return groups
