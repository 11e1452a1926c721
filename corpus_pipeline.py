"""A training corpus from raw documents: good text, one copy of each, no shared passages, no test items, as tokens.

Each stage takes the rows that the stage before it kept and is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import bpe, decontaminate, quality_rules, repeated_bytes, simhash
from tidewater.llm.frames import read_table
from tidewater.session import new_workspace

#: Bytes of the shortest repeated passage: 50 words of three letters with the blanks between them.
PASSAGE_BYTES = 199
#: Whole texts are large rows, so fewer of them wait in memory: Parquet writers flush after 16 MB instead of
#: 128 MB, and Python workers get 1,000 rows at a time instead of 10,000.
TEXT_SETTINGS = {"parquet.block.size": str(16 << 20), "spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def _set_for_texts(spark: SparkSession) -> None:
    for name, value in TEXT_SETTINGS.items():
        spark.conf.set(name, value)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    _set_for_texts(spark)
    return quality_rules.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    _set_for_texts(spark)
    return simhash.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of about 50 words or more that occur more than once; no copy of a passage stays."""
    _set_for_texts(spark)
    return repeated_bytes.without_repeats(docs, length=PASSAGE_BYTES)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the test items in ``benchmark``."""
    _set_for_texts(spark)
    return decontaminate.remove_passages(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text and the text they decode to."""
    _set_for_texts(spark)
    return bpe.round_trip(docs, readable=True)


STAGES = [
    ("quality rules", quality),
    ("near-duplicate removal", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", benchmark_passages),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents`` and return the last one's rows."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
