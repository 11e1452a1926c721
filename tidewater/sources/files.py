"""File sources: CSV by position, daily and partitioned files, JSON, Parquet, listings."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tidewater.sinks import storage

# Instants in CSV files keep microseconds and an explicit offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def csv_options(header: bool = True, sep: str = ",", multi_line: bool = True) -> dict[str, str]:
    """RFC 4180 quoting (doubled quotes), fields kept exactly, empty field read as NULL.

    ``multiLine`` lets quoted fields hold line breaks; it also makes each file one
    split, so callers with huge single files and no embedded newlines turn it off.
    """
    return {
        "header": str(header).lower(),
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "multiLine": str(multi_line).lower(),
        "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": CSV_TIMESTAMP_FORMAT,
        "mode": "PERMISSIVE",
    }


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType,
    header: bool = True,
    sep: str = ",",
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV binding fields to ``schema`` by position; header names are ignored."""
    reader = spark.read.schema(schema).options(**csv_options(header, sep, multi_line)).option("enforceSchema", "true")
    return reader.csv(path if isinstance(path, str) else list(path))


def read_daily_csv(
    spark: SparkSession,
    root: str,
    prefix: str,
    days: str | Sequence[str],
    schema: StructType,
    day_col: str = "load_date",
    sep: str = ";",
) -> DataFrame:
    """Read the files ``<root>/<prefix>_<day>.csv`` (all text) and keep each file's own day.

    Several days are read in one scan; each row is kept only when its ``day_col``
    equals the day in its file's name, as a single-day run would.
    """
    days = [days] if isinstance(days, str) else list(days)
    paths = [f"{root.rstrip('/')}/{prefix}_{d}.csv" for d in days]
    df = read_csv(spark, paths, schema, header=True, sep=sep)
    # The day comes from the ``<prefix>_<day>.csv`` path segment (a file, or a folder of parts).
    file_day = F.regexp_extract(
        F.col("_metadata.file_path"), "/" + re.escape(prefix) + r"_(\d{4}-\d{2}-\d{2})\.csv(/|$)", 1
    )
    return df.where(F.col(day_col) == file_day).select(*schema.fieldNames())


def read_partition(
    spark: SparkSession,
    root: str,
    schema: StructType,
    days: Column | Sequence[str] | str,
    partition_col: str = "partition_date",
    header: bool = True,
) -> DataFrame:
    """Read only the ``<partition_col>=<day>`` folders asked for, via partition pruning.

    ``schema`` names the data columns; the partition column is added as a date.
    """
    full = StructType(schema.fields + [StructField(partition_col, DateType())])
    df = spark.read.schema(full).options(**csv_options(header)).option("basePath", root).csv(root)
    if isinstance(days, Column):
        cond = days
    else:
        days = [days] if isinstance(days, str) else list(days)
        cond = F.col(partition_col).isin([F.lit(d).cast("date") for d in days])
    return df.where(cond)


def read_json(spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read JSON documents from a file or folder, with a declared schema by default."""
    reader = spark.read.option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet dataset; ``key=value`` folders become typed partition columns."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def stream_location(spark: SparkSession, location: str) -> tuple[str, str | None]:
    """The folder to stream a Parquet dataset from, and a file-name filter where it is a single file.

    Spark streams folders only, so a single ``*.parquet`` file is streamed through its folder. A folder
    of part files is streamed itself: the filter would compare its name with those of the parts.
    """
    folder, _, name = location.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and "=" not in name and not storage.is_folder(spark, location):
        return folder, name
    return location, None


def discover_batches(
    spark: SparkSession,
    root: str,
    prefix: str,
    default: str,
    suffix: str = ".csv",
) -> DataFrame:
    """Batch dates named in file names ``<prefix>_yyyy-MM-dd<suffix>``: earliest (or default) and count.

    The folder is listed by a distributed ``binaryFile`` scan that selects only the
    path, so file contents are never read.
    """
    listing = spark.read.format("binaryFile").load(root).select("path")
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    pattern = "^" + re.escape(prefix) + r"_(\d{4}-\d{2}-\d{2})" + re.escape(suffix) + "$"
    day = F.try_to_date(F.regexp_extract(name, pattern, 1), "yyyy-MM-dd")
    found = listing.select(F.when(name.rlike(pattern), day).alias("day")).where(F.col("day").isNotNull())
    return found.agg(
        F.coalesce(F.min("day"), F.lit(default).cast("date")).alias("earliest"),
        F.count(F.lit(1)).alias("batches"),
    )


def file_inventory(df: DataFrame, partition_col: str | None, ts_col: str) -> DataFrame:
    """Row count and time range per stored partition (or per file when ``partition_col`` is None)."""
    key = F.col("_metadata.file_path").alias("file_path") if partition_col is None else F.col(partition_col)
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(ts_col).alias(f"first_{ts_col}"),
        F.max(ts_col).alias(f"last_{ts_col}"),
    )
