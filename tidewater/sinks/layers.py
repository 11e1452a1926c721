"""Layers (raw, staging, marts) as catalog namespaces of Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_layer(spark: SparkSession, layer: str, location: str, schemas: Mapping[str, StructType]) -> list[str]:
    """Create the namespace ``layer`` at ``location`` and an empty Parquet table per schema."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(layer)} LOCATION '{location}'")
    made = []
    for table, schema in schemas.items():
        columns = ", ".join(f"{_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        name = f"{_ident(layer)}.{_ident(table)}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}/{table}'")
        made.append(f"{layer}.{table}")
    return made


def drop_layer(spark: SparkSession, layer: str, tables: list[str] | None = None) -> None:
    """Drop the layer's tables (all, or the named ones) and then the namespace if it is empty."""
    names = tables if tables is not None else [r.tableName for r in spark.sql(f"SHOW TABLES IN {_ident(layer)}").collect()]
    for table in names:
        spark.sql(f"DROP TABLE IF EXISTS {_ident(layer)}.{_ident(table)}")
    if tables is None:
        spark.sql(f"DROP DATABASE IF EXISTS {_ident(layer)}")
