"""Schemas of the JSON payloads and their tolerant decoding.

Leaf fields whose type a producer may get wrong are declared as strings and cast
with ``try_cast`` afterwards, so one bad field never turns a whole record into a
parse failure. A record is malformed only when its text is not a JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

CORRUPT = "_corrupt_record"

# A change row of the order_events table as the change-data-capture envelope carries it.
ORDER_EVENT_ROW = StructType(
    [
        StructField("id", LongType()),
        StructField("order_id", LongType()),
        StructField("status", StringType()),
        StructField("ts", LongType()),
    ]
)

CHANGE_ENVELOPE = StructType(
    [
        StructField("before", ORDER_EVENT_ROW),
        StructField("after", ORDER_EVENT_ROW),
        StructField("source", StructType([StructField("lsn", LongType()), StructField("ts_ms", LongType())])),
        StructField("op", StringType()),
        StructField("ts_ms", LongType()),
        StructField(CORRUPT, StringType()),
    ]
)

CLICK_PARAMS = StructType(
    [
        StructField(name, StringType())
        for name in (
            "event_type_id",
            "event_type",
            "user_id",
            "platform_token",
            "ipv4",
            "country",
            "uuid_track",
            "uuid_track_current",
            "uuid_track_prev",
            "uuid_playlist",
            "uuid_track_like_status",
        )
    ]
)

CLICK_EVENT = StructType(
    [
        StructField("event_params", CLICK_PARAMS),
        StructField(
            "event_timestamp_ms",
            StructType([StructField("ts", StringType()), StructField("ts_ms", StringType())]),
        ),
        StructField(CORRUPT, StringType()),
    ]
)

QUAKE_PROPERTIES = StructType(
    [
        StructField("mag", DoubleType()),
        StructField("place", StringType()),
        StructField("time", LongType()),
        StructField("updated", LongType()),
        StructField("url", StringType()),
        StructField("felt", LongType()),
        StructField("tsunami", LongType()),
        StructField("status", StringType()),
        StructField("magType", StringType()),
        StructField("type", StringType()),
        StructField("title", StringType()),
    ]
)

QUAKE_FEATURE = StructType(
    [
        StructField("id", StringType()),
        StructField("properties", QUAKE_PROPERTIES),
        StructField("geometry", StructType([StructField("coordinates", ArrayType(DoubleType()))])),
    ]
)

QUAKE_PAGE = StructType([StructField("features", ArrayType(QUAKE_FEATURE))])


def decode_json(c: Column, schema: StructType) -> Column:
    """Bytes or text to a struct; the struct carries ``_corrupt_record`` for bad input."""
    return F.from_json(c.cast("string"), schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def with_decoded(df: DataFrame, value: Column | str, schema: StructType, name: str) -> DataFrame:
    """``df`` with ``value`` decoded as column ``name``, each message parsed once.

    The struct comes out of an explode of one element: later filters and projections then refer
    to it instead of each repeating the parse.
    """
    value = F.col(value) if isinstance(value, str) else value
    return df.select("*", F.explode(F.array(decode_json(value, schema))).alias(name))


def parsed_ok(decoded: Column) -> Column:
    """True when the decoded text was a complete JSON object."""
    return decoded.isNotNull() & decoded[CORRUPT].isNull()


def to_long(c: Column) -> Column:
    """Integral text (as a JSON number's text) to bigint; anything else gives NULL."""
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("bigint"))


def json_total(c: Column | str) -> Column:
    """Sum of the numeric values of a JSON object held as text, per row.

    Non-numeric values count as NULL and are skipped; malformed text gives NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    values = F.map_values(F.from_json(c, "map<string,string>"))
    numbers = F.filter(F.transform(values, lambda v: v.try_cast("double")), lambda v: v.isNotNull())
    return F.when(values.isNotNull(), F.aggregate(numbers, F.lit(0.0), lambda acc, v: acc + v))
