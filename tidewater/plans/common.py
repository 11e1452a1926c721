"""Shared helpers of the jobs: reading raw tables and their current image."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.catalog import RETAIL_TABLES, read_source
from tidewater.operators.versions import latest_rows
from tidewater.session import materialize


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every line of raw table ``name`` as loaded, read with its declared schema."""
    return read_source(spark, root, name)


def current(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Latest line per sk (greatest uploaded_at) of a raw retail table.

    With ``columns`` only those are read besides sk and uploaded_at. The reduction packs what it
    is given into one value, so the scan can't leave out columns by itself.
    """
    lines = read_source(spark, root, name)
    return latest_rows(lines.select("sk", "uploaded_at", *columns) if columns else lines, ["sk"], ["uploaded_at"])


def current_star(spark: SparkSession, root: str, tables=RETAIL_TABLES, stored: bool = False) -> dict[str, DataFrame]:
    """Current image of each table; ``stored`` writes them once for jobs that read them many times."""
    images = {name: current(spark, root, name) for name in tables}
    if stored:
        images = run_parallel({name: (lambda df=df, name=name: materialize(df, name)) for name, df in images.items()})
    return images


def run_parallel(tasks: dict, workers: int = 5) -> dict:
    """Run independent Spark actions from several threads so their jobs share the cluster.

    Each task is a callable; results are returned by name and the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=min(workers, max(len(tasks), 1))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def utc(text: str) -> Column:
    """A UTC instant literal from 'yyyy-MM-dd HH:mm:ss' text, independent of the session zone."""
    return F.to_timestamp(F.lit(text.replace(" ", "T") + "Z"), "yyyy-MM-dd'T'HH:mm:ssXXX")


def distinct_lines(df: DataFrame, keys=("sk", "uploaded_at")) -> DataFrame:
    """One line per (sk, uploaded_at): lines equal in those columns are copies."""
    return df.dropDuplicates(list(keys))
