"""Generated number series, crossed with labels and dated backwards by hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def series(spark: SparkSession, n: int, labels: Sequence[str], as_of: Column) -> DataFrame:
    """Rows (id, name, dt) for ids 0..n-1 and every label; dt is the date ``id`` hours before ``as_of``.

    ``spark.range`` generates the ids in parallel, so ``n`` may be large.
    """
    ids = spark.range(n).select(F.col("id"))
    crossed = ids.select("id", F.explode(F.array(*[F.lit(x) for x in labels])).alias("name"))
    moment = as_of - F.make_dt_interval(F.lit(0), F.col("id").cast("int"))
    return crossed.withColumn("dt", F.to_date(moment))
