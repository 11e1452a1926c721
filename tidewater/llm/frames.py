"""Shared ways to read tables and to run a function over whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text handed to one call of a text function; longer texts come alone.
PIECE_BYTES = 4_000_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` below the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def pieces(batches: Iterable[pa.RecordBatch], text: int = 1, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts in column number ``text`` stay near ``most`` bytes.

    Python workers live on after a task, so what Arrow has freed since the last batch goes back to the system.
    """
    for batch in batches:
        pa.default_memory_pool().release_unused()
        start, size = 0, 0
        for row, value in enumerate(batch.column(text)):
            size += len(value.as_buffer() or b"") if value.is_valid else 0
            if size >= most:
                yield batch.slice(start, row + 1 - start)
                start, size = row + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)
    pa.default_memory_pool().release_unused()


def map_texts(docs: DataFrame, make: Callable[[], Callable], fields: str, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Run a function over the texts of ``docs`` and return the id with the new columns.

    ``make`` is called once per task and returns a function that takes a list of texts
    (null becomes the empty text) and returns one Arrow array per field of ``fields``,
    a DDL string. Other columns of ``docs`` are neither read nor returned, so their names
    cannot clash with the new ones.
    """
    schema = StructType([docs.schema[id_col], *StructType.fromDDL(fields).fields])

    def run(batches):
        function = make()
        names = schema.fieldNames()
        for piece in pieces(batches):
            texts = [value or "" for value in piece.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([piece.column(0), *function(texts)], names)

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, schema)
