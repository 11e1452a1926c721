"""Small file-system helpers over Hadoop's FileSystem API.

They work on any store Spark can write to (local disk, HDFS, object stores) and
only touch metadata or tiny marker files; data always moves through Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its file system; without one it lies on Spark's default file system."""
    fs, jpath = _jvm_path(spark, path)
    return fs.makeQualified(jpath).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, jpath = _jvm_path(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder; a file or a missing path is none."""
    fs, jpath = _jvm_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names (not paths) of the entries directly below ``path``; empty if missing."""
    fs, jpath = _jvm_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 marker file, replacing it atomically where the store allows."""
    fs, jpath = _jvm_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + "._tmp")
    stream = fs.create(tmp, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(jpath):
        fs.delete(jpath, False)
    if not fs.rename(tmp, jpath):
        raise OSError(f"could not commit {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small UTF-8 marker file."""
    fs, jpath = _jvm_path(spark, path)
    stream = fs.open(jpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (staging copies, superseded versions)."""
    fs, jpath = _jvm_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` (creating the parent folder); raise when the store refuses."""
    fs, jsrc = _jvm_path(spark, src)
    jvm = spark.sparkContext._jvm
    jdst = jvm.org.apache.hadoop.fs.Path(dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")
