"""Topic sources: Kafka when a broker is given, otherwise a folder of landed records.

Both expose the Kafka record columns (key, value, topic, partition, offset,
timestamp, timestampType), so every transform downstream is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.catalog import SCHEMAS
from tidewater.sources.files import stream_location

RECORD_SCHEMA = SCHEMAS["topic_messages"]


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "latest",
    streaming: bool = True,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger and streaming:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def topic_records(
    spark: SparkSession,
    location: str,
    topic: str | None = None,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records landed as Parquet with the Kafka record columns, as a batch or a file stream."""
    if streaming:
        folder, name = stream_location(spark, location)
        reader = spark.readStream.schema(RECORD_SCHEMA)
        if name is not None:
            reader = reader.option("pathGlobFilter", name)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(folder)
    else:
        df = spark.read.schema(RECORD_SCHEMA).parquet(location)
    return df if topic is None else df.where(F.col("topic") == F.lit(topic))


def source_records(
    spark: SparkSession,
    location: str | None,
    topic: str,
    servers: str | None = None,
    streaming: bool = False,
) -> DataFrame:
    """Kafka when ``servers`` is given, else the landed records at ``location``."""
    if servers:
        return read_topic(spark, servers, topic, starting="earliest", streaming=streaming)
    return topic_records(spark, location, topic, streaming=streaming)
