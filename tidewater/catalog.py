"""Declared schemas and rules of the raw tables, and a reader for a folder of them.

A folder holds one Parquet dataset per table, ``<root>/<name>.parquet``. Reading
with the declared schema (rather than inferring it) keeps every job's types fixed
and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields])


S, L, TS = StringType(), LongType(), TimestampType()

SCHEMAS: dict[str, StructType] = {
    "retail_categories": _schema(("sk", L), ("bk", S), ("category", L), ("description", S), ("uploaded_at", TS)),
    "retail_clients": _schema(
        ("sk", L), ("bk", S), ("inn", S), ("ogrn", S), ("address", S), ("email", S), ("phone", S), ("uploaded_at", TS)
    ),
    "retail_products": _schema(
        ("sk", L), ("bk", S), ("category", L), ("description", S), ("service_time", S), ("uploaded_at", TS)
    ),
    "retail_orders": _schema(
        ("sk", L), ("bk", S), ("client", L), ("created_at", S), ("closed_at", S), ("uploaded_at", TS)
    ),
    "retail_order_items": _schema(
        ("sk", L),
        ("bk", S),
        ("order_id", L),
        ("product", L),
        ("amount", IntegerType()),
        ("price", DecimalType(12, 2)),
        ("discount", DecimalType(4, 2)),
        ("uploaded_at", TS),
    ),
    "card_orders": _schema(("card_num_md5", S), ("card_order_dt", S), ("url", S), ("cookie", S), ("load_date", S)),
    "card_statuses": _schema(("status", S), ("datetime", S), ("card_num", S), ("card_num_md5", S), ("load_date", S)),
    "card_transactions": _schema(("card_num", S), ("amount", S), ("transaction_datetime", S), ("load_date", S)),
    "quake_pages": _schema(("feed_day", DateType()), ("page", IntegerType()), ("fetched_at", TS), ("body", S)),
    "quake_regions": _schema(("place_pattern", S), ("region", S), ("place_hash", S)),
    "topic_messages": _schema(
        ("key", BinaryType()),
        ("value", BinaryType()),
        ("topic", S),
        ("partition", IntegerType()),
        ("offset", L),
        ("timestamp", TS),
        ("timestampType", IntegerType()),
    ),
    "app_installs": _schema(("user_id", L), ("os", S), ("ts", TS)),
    "install_arrivals": _schema(("install_id", L), ("user_id", L), ("os", S), ("ts", TS), ("received_at", TS)),
}

RETAIL_TABLES = (
    "retail_categories",
    "retail_clients",
    "retail_products",
    "retail_orders",
    "retail_order_items",
)


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str


@dataclass(frozen=True)
class TableRules:
    """Keys, references and checks of one star table, as a validated load enforces them."""

    name: str
    keys: tuple[str, ...] = ("sk",)
    optional: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    load_stamp: str = "uploaded_at"

    def required(self, columns: list[str]) -> list[str]:
        return [c for c in columns if c not in self.optional]


STAR_RULES: dict[str, TableRules] = {
    "retail_categories": TableRules(
        "retail_categories",
        optional=("category", "description"),
        references=(Reference("category", "retail_categories"),),
    ),
    "retail_clients": TableRules(
        "retail_clients",
        optional=("inn", "ogrn", "address", "email", "phone"),
        unique=("inn", "ogrn"),
        widths={"inn": 12, "ogrn": 15},
    ),
    "retail_products": TableRules(
        "retail_products",
        optional=("description",),
        references=(Reference("category", "retail_categories"),),
    ),
    "retail_orders": TableRules(
        "retail_orders",
        optional=("closed_at",),
        unique=("bk",),
        references=(Reference("client", "retail_clients"),),
    ),
    "retail_order_items": TableRules(
        "retail_order_items",
        optional=("discount",),
        references=(Reference("order_id", "retail_orders"), Reference("product", "retail_products")),
    ),
}

# Parents before children: the order in which a validated load upserts the star.
LOAD_ORDER = RETAIL_TABLES


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` in folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
