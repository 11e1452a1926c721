"""Table writers with safe publication.

A *versioned table* is a folder of numbered version folders (``v000001`` ...).
Each publication writes a complete new version; Spark's job commit drops a
``_SUCCESS`` marker into it, and readers take the newest version that has one.
A failed or half-written publication therefore never becomes visible, and the
previous version stays readable. Versions are never rewritten in place, so a job
may read the current version while writing the next one.

Tables below one folder can be published *together*: a small record names the version of each, and
readers follow the newest record. It is written last, so they see either all new versions or none.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.temporal import utc_date
from tidewater.session import materialize
from tidewater.sinks import storage
from tidewater.sources.files import csv_options

_PREFIX = "v"
_RECORDS = "_published"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n[1:]) for n in storage.list_names(spark, root) if n.startswith(_PREFIX) and n[1:].isdigit())


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version of the table at ``root``, or None.

    For a table published together with others it is the version that their newest record names.
    """
    folder, _, name = root.rpartition("/")
    record = _record(spark, folder)
    if name in record:
        return record[name] and f"{root}/{record[name]}"
    for v in reversed(_versions(spark, root)):
        path = f"{root}/{_PREFIX}{v:06d}"
        if storage.exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def _record(spark: SparkSession, folder: str) -> dict[str, str | None]:
    """Version folder of each table that is published together with others below ``folder``; None before its first."""
    names = [n for n in storage.list_names(spark, f"{folder}/{_RECORDS}") if n.endswith(".json")] if folder else []
    return json.loads(storage.read_text(spark, f"{folder}/{_RECORDS}/{max(names)}")) if names else {}


def _set_record(spark: SparkSession, folder: str, versions: Mapping[str, str | None]) -> None:
    """Make ``versions`` current, all at once; tables not named keep theirs."""
    count = len([n for n in storage.list_names(spark, f"{folder}/{_RECORDS}") if n.endswith(".json")])
    storage.write_text(spark, f"{folder}/{_RECORDS}/{count + 1:09d}.json", json.dumps({**_record(spark, folder), **versions}))


def current_number(spark: SparkSession, root: str) -> int | None:
    """Number of the newest committed version, or None."""
    path = current_version(spark, root)
    return None if path is None else int(path.rsplit("/", 1)[-1][len(_PREFIX):])


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest committed version as a DataFrame; None when nothing was published."""
    path = current_version(spark, root)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def publish(df: DataFrame, root: str, partition_by: Sequence[str] = (), version: int | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root``; return its path.

    With ``version`` the number is given, and a half-written version of that number is replaced.
    """
    path = _write_version(df, root, partition_by, version)
    folder, _, name = root.rpartition("/")
    if name in _record(df.sparkSession, folder):
        _set_record(df.sparkSession, folder, {name: path.rsplit("/", 1)[-1]})
    return path


def _write_version(df: DataFrame, root: str, partition_by: Sequence[str] = (), version: int | None = None) -> str:
    versions = _versions(df.sparkSession, root)
    number = version if version is not None else (versions[-1] + 1 if versions else 1)
    path = f"{root}/{_PREFIX}{number:06d}"
    writer = df.write.mode("errorifexists" if version is None else "overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish_together(frames: Mapping[str, DataFrame], folder: str) -> None:
    """Publish the next version of each table ``folder/<name>`` so that readers switch to all of them at once.

    Until the last one is written, and for good if one fails, every reader stays on the old versions.
    """
    spark = next(iter(frames.values())).sparkSession
    known = _record(spark, folder)
    if not known.keys() >= frames.keys():
        # From here on only a record makes a version of these tables current.
        old = {name: current_version(spark, f"{folder}/{name}") for name in frames if name not in known}
        _set_record(spark, folder, {name: path and path.rsplit("/", 1)[-1] for name, path in old.items()})
    with ThreadPoolExecutor(max_workers=5) as pool:
        written = {name: pool.submit(_write_version, df, f"{folder}/{name}") for name, df in frames.items()}
        versions = {name: path.result().rsplit("/", 1)[-1] for name, path in written.items()}
    _set_record(spark, folder, versions)


def full_refresh(df: DataFrame, root: str) -> str:
    """Replace the table with a full snapshot; rows absent from it do not survive."""
    return publish(df, root)


def truncate(spark: SparkSession, root: str) -> str:
    """Publish an empty version with the current schema (the table keeps its columns)."""
    current = read_current(spark, root)
    if current is None:
        raise FileNotFoundError(f"no committed version at {root}")
    return publish(spark.createDataFrame([], current.schema), root)


def reload(df: DataFrame, root: str, stamp_col: str, as_of: Column) -> str:
    """Publish ``df`` stamped with the load time ``as_of`` as the table's new content."""
    cols = [as_of.cast("timestamp").alias(c) if c == stamp_col else F.col(c) for c in df.columns]
    return publish(df.select(*cols), root)


def retype(spark: SparkSession, root: str, column: str, dtype: str) -> str:
    """Rewrite the table with ``column`` cast to ``dtype`` (values unchanged) as a new version."""
    current = read_current(spark, root)
    if current is None:
        raise FileNotFoundError(f"no committed version at {root}")
    cols = [F.col(c).cast(dtype).alias(c) if c == column else F.col(c) for c in current.columns]
    return publish(current.select(*cols), root)


def append_by_date(df: DataFrame, path: str, ts_col: str, date_col: str = "event_date") -> None:
    """Append rows partitioned by the UTC date of ``ts_col`` (NULL time: NULL date partition).

    Rows are gathered by date first, so a date gets few files; adaptive execution splits a date
    that is too large for one task. Sorting by the date keeps one open file per task at a time.
    """
    out = df.withColumn(date_col, utc_date(ts_col)).hint("rebalance", date_col)
    out.sortWithinPartitions(date_col).write.mode("append").partitionBy(date_col).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet",
                         gather: bool = True, **options) -> None:
    """Replace exactly the partitions present in ``df``; other partitions are untouched.

    ``gather`` brings the rows of a partition together first, so that it gets few files.
    """
    writer = (
        (df.hint("rebalance", *partition_by) if gather else df).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .options(**options)
    )
    writer.format(fmt).save(path)


def compact_by_date(table: DataFrame, path: str, date_col: str = "event_date", file_bytes: int = 128 << 20) -> list:
    """Rewrite each date of the table at ``path`` that has more files than its size needs; return those dates.

    ``table`` is the table as read from ``path``. Its other dates stay untouched. The rows are
    stored apart before Spark swaps in the new partitions on commit, so a failure while reading
    or writing leaves the table as it was. Should the swap itself be cut off, the rows are still in
    the stored copy below ``spark.checkpoint.dir``.
    """
    files = table.select(date_col, "_metadata.file_path", "_metadata.file_size").distinct()
    days = files.groupBy(date_col).agg(
        F.count("*").alias("files"), F.ceil(F.sum("file_size") / file_bytes).cast("int").alias("_pieces"))
    crowded = days.where("files > _pieces").drop("files").collect()  # one row per date
    if not crowded:
        return []
    dates = [row[0] for row in crowded]
    picked = F.col(date_col).isin([d for d in dates if d is not None]) | (F.col(date_col).isNull() & F.lit(None in dates))
    pieces = table.sparkSession.createDataFrame(crowded, "_date date, _pieces int")
    rows = table.where(picked).join(pieces, F.col(date_col).eqNullSafe(F.col("_date"))).drop("_date")
    rows = materialize(rows.withColumn("_piece", F.floor(F.rand(7) * F.col("_pieces"))), "compaction")
    overwrite_partitions(rows.repartition(date_col, "_piece").select(*table.columns), path, [date_col], gather=False)
    return dates


def clear_stale(
    written: DataFrame, path: str, partition_by: Sequence[str], column: str, values: Iterable[object],
    write: Callable[[DataFrame, str], None] = lambda rows, folder: rows.write.mode("overwrite").parquet(folder),
) -> None:
    """Overwrite with no rows each stored partition of the loaded ``values`` of ``column`` that ``written`` does not fill.

    Dynamic overwrite leaves a partition alone when the new rows have none for it, so a rerun whose
    rows moved or went would keep the old ones. ``write(rows, folder)`` writes one partition.
    """
    spark = written.sparkSession
    rows = written.select(*partition_by).distinct().collect()  # one row per partition
    filled = {tuple(f"{c}={_NULL_PARTITION if v is None else v}" for c, v in zip(partition_by, row)) for row in rows}
    loaded = {f"{column}={v}" for v in values}
    folders: list[tuple[str, ...]] = [()]
    for _ in partition_by:
        folders = [(*f, n) for f in folders for n in storage.list_names(spark, "/".join([path, *f])) if "=" in n]
    for folder in folders:
        if loaded.intersection(folder) and folder not in filled:
            write(written.drop(*partition_by).where(F.lit(False)), "/".join([path, *folder]))


def write_clustered(df: DataFrame, path: str, partition_by: Sequence[str], order_by: Sequence[str], mode: str = "append") -> None:
    """Partition by ``partition_by`` and sort within files by it and ``order_by``.

    Range partitioning on the full sort key spreads a hot partition value over
    several tasks while keeping every file sorted, which gives tight Parquet
    min/max statistics for data skipping.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = list(partition_by) + list(order_by)
    clustered = df.repartitionByRange(n, *key).sortWithinPartitions(*key)
    writer = clustered.write.mode(mode).partitionBy(*partition_by)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    header: bool = True,
    sep: str = ",",
    partition_by: Sequence[str] = (),
) -> None:
    """Write CSV with RFC 4180 quoting, fields exactly as stored; partitions replaced dynamically."""
    opts = csv_options(header=header, sep=sep)
    opts.pop("multiLine")
    writer = df.write.mode(mode).options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


def land_raw(df: DataFrame, path: str, key_col: str) -> None:
    """Store payloads unchanged under ``key_col`` partitions; rerunning a key replaces it."""
    overwrite_partitions(df, path, [key_col])
