"""Token ids in length-delimited binary files, with an offset index for shuffled reads.

A record is an unsigned 64-bit length, a masked checksum of the length's eight bytes, the data,
and a masked checksum of the data. The data is one byte that says how wide an id is, 2 or 4 bytes,
followed by the ids; all numbers are little-endian and unsigned. Beside each ``part-N.tokens`` file, ``part-N.index.parquet`` lists the id of
each document with the offset of its record and the number of its tokens.
"""

from __future__ import annotations

import struct
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.bpe import Encoder, Vocabulary, byte_letters, load_encoder
from tidewater.llm.frames import pieces, read_table
from tidewater.session import new_workspace
from tidewater.sinks import storage

END_ID = 1
#: Bytes before and after the data of a record.
HEAD, TAIL = 12, 4
INDEX = pa.schema([("doc_id", pa.int64()), ("offset", pa.int64()), ("n_tokens", pa.int64())])


class LibraryEncoder(Encoder):
    """Asks the tokenizers library for the ids of each word that it has not met yet."""

    def __init__(self, source: str):
        from tokenizers import Tokenizer

        super().__init__(Vocabulary(source))
        self.model = Tokenizer.from_str(source).model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}

    def word(self, word: bytes) -> bytes:
        pieces_of_word = self.model.tokenize(word.decode("latin-1").translate(self.letters))
        return np.array([piece.id for piece in pieces_of_word], dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def _library_encoder(source: str) -> LibraryEncoder:
    return LibraryEncoder(source)


def masked(data: bytes) -> int:
    """CRC-32 turned by 15 bits plus a constant, so that a checksum of checksums stays telling."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def serialized(ids: np.ndarray) -> bytes:
    """The data of a record; ids take two bytes each where all of a document's fit."""
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    return bytes([width]) + ids.astype(f"<u{width}").tobytes()


def restored(data: bytes) -> np.ndarray:
    """The ids in the data of a record, as little-endian unsigned 32-bit numbers."""
    return np.frombuffer(data, dtype=f"<u{data[0]}", offset=1).astype("<u4")


def frame(data: bytes) -> bytes:
    """One record around ``data``."""
    length = struct.pack("<Q", len(data))
    return length + struct.pack("<I", masked(length)) + data + struct.pack("<I", masked(data))


def read_record(file, path: str = "") -> bytes:
    """The data of the record at the file's position; a damaged record raises ValueError."""
    head = file.read(HEAD)
    if len(head) < HEAD or struct.unpack("<QI", head)[1] != masked(head[:8]):
        raise ValueError(f"damaged record length in {path}")
    data, check = file.read(struct.unpack("<QI", head)[0]), file.read(TAIL)
    if len(check) < TAIL or struct.unpack("<I", check)[0] != masked(data):
        raise ValueError(f"damaged record data in {path}")
    return data


def _open(folder: str):
    """The file system of a shared folder and the folder's path there; without a scheme it is a local one."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every whole text, end it with ``END_ID``, and write the ids to ``folder`` in ascending id order.

    Files follow the ids' order, and so do the records in them; equal ids are ordered by text and
    a null id comes first. A null text counts as empty and leaves a record with the end id alone.
    Each task writes under a name of its own and renames at the end, so a repeated task leaves a
    whole file. Returns one row per file: ``part``, ``n_records`` and ``n_tokens``; an empty table
    writes no file. The folder must be one that every executor reaches.
    """
    encoder_of = load_encoder(docs.sparkSession, tokenizer, _library_encoder)
    folder = storage.qualified(docs.sparkSession, folder)

    def write(batches):
        encoder, end = encoder_of(), struct.pack("<I", END_ID)
        system, root = _open(folder)
        part, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        name, index, offset = f"{root}/part-{part:05d}", [], 0
        file = None
        for piece in pieces(batches):
            if file is None:
                system.create_dir(root, recursive=True)
                file = system.open_output_stream(f"{name}.{attempt}")
            ids = [np.frombuffer(encoder.text(text or "") + end, dtype="<u4") for text in piece.column(1).to_pylist()]
            records = [frame(serialized(x)) for x in ids]
            file.write(b"".join(records))
            steps = np.cumsum([len(x) for x in records])
            index.append(pa.record_batch([piece.column(0), pa.array(offset + np.r_[0, steps[:-1]]), pa.array([len(x) for x in ids])], schema=INDEX))
            offset += int(steps[-1])
        if file is not None:
            file.close()
            table = pa.Table.from_batches(index)
            with system.open_output_stream(f"{name}.index.{attempt}") as out:
                pq.write_table(table, out)
            system.move(f"{name}.index.{attempt}", f"{name}.index.parquet")
            system.move(f"{name}.{attempt}", f"{name}.tokens")
            yield pa.record_batch([[part], [table.num_rows], [int(np.sum(table["n_tokens"].to_numpy()))]], names=["part", "n_records", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = ordered.mapInArrow(write, "part long, n_records long, n_tokens long").toArrow()  # one row per file
    return docs.sparkSession.createDataFrame(written.to_pandas(), "part long, n_records long, n_tokens long")


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """Read the records of ``files``, as ``write_tokens`` returns them, with each file in a task of its own.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.
    """
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    folder = storage.qualified(files.sparkSession, folder)
    placed = files.select("part", F.coalesce(before, F.lit(0)).alias("start"))  # a row per file

    def read(batches):
        system, root = _open(folder)
        for batch in batches:
            for part, start in zip(*(column.to_pylist() for column in batch.columns)):
                name = f"{root}/part-{part:05d}"
                with system.open_input_file(f"{name}.index.parquet") as file:
                    index = pq.read_table(file)
                with system.open_input_stream(f"{name}.tokens", buffer_size=1 << 20) as file:
                    for rows in index.to_batches(max_chunksize=500):
                        ids = [restored(read_record(file, name)).tobytes() for _ in range(rows.num_rows)]
                        counts = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                        starts = start + np.cumsum(counts) - counts
                        start += int(counts.sum())
                        yield pa.record_batch([rows.column(0), pa.array(starts), pa.array(counts), pa.array(ids, pa.binary())],
                                              names=["doc_id", "start", "n_tokens", "ids"])

    return (placed.repartition(max(1, files.count()), "part")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def read_at(folder: str, part: int, offset: int) -> np.ndarray:
    """Ids of the one record at ``offset`` of file ``part``, as the index gives them."""
    system, root = _open(folder)
    with system.open_input_file(f"{root}/part-{part:05d}.tokens") as file:
        file.seek(offset)
        return restored(read_record(file, folder))


def token_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from the files written for it."""
    folder = new_workspace(spark, "tokens")
    files = write_tokens(read_table(spark, root, "documents"), folder)
    return read_tokens(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
