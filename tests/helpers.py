"""Small helpers for tests that build their own input tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tidewater.catalog import SCHEMAS
from tidewater.session import new_workspace


def table_folder(spark, tables: dict[str, DataFrame | list]) -> str:
    """Write made-up tables as ``<folder>/<name>.parquet`` and return the folder."""
    folder = new_workspace(spark, f"tables-{uuid.uuid4().hex[:6]}")
    for name, rows in tables.items():
        df = rows if isinstance(rows, DataFrame) else spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
