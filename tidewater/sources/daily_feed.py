"""A Python data source that fetches one document per day, each day in its own task.

``spark.read.format("daily_feed")`` with options ``url`` (a template holding
``{day}``), ``start`` and ``end`` (``[start, end)``, yyyy-MM-dd) returns
``feed_day, page, fetched_at, body``; a day without features returns no
rows. A day that cannot be fetched, or whose answer is no feature document, raises, so a
bookmark never moves past it.
Any scheme ``urllib`` understands works (``file://`` in tests, ``https://`` in use).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType, TimestampType

FEED_SCHEMA = StructType(
    [
        StructField("feed_day", DateType()),
        StructField("page", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)


class DayPartition(InputPartition):
    def __init__(self, day: str):
        super().__init__(day)
        self.day = day


class DailyFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.start = dt.date.fromisoformat(options["start"])
        self.end = dt.date.fromisoformat(options["end"])
        self.timeout = float(options.get("timeout", "60"))

    def partitions(self):
        days = (self.end - self.start).days
        return [DayPartition((self.start + dt.timedelta(days=i)).isoformat()) for i in range(max(days, 0))]

    def read(self, partition: DayPartition):
        import json
        import urllib.request

        url = self.url.format(day=partition.day)
        with urllib.request.urlopen(url, timeout=self.timeout) as response:
            body = response.read().decode("utf-8")
        document = json.loads(body)
        if not isinstance(document, dict) or "features" not in document:
            raise ValueError(f"the answer for {partition.day} is no feature document")
        if document["features"]:
            yield (dt.date.fromisoformat(partition.day), 0, dt.datetime.now(dt.timezone.utc), body)


class DailyFeedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "daily_feed"

    def schema(self):
        return FEED_SCHEMA

    def reader(self, schema):
        return DailyFeedReader(self.options)


def register(spark) -> None:
    """Make ``format("daily_feed")`` available in this session."""
    spark.dataSource.register(DailyFeedSource)


def read_daily_feed(spark, url: str, start: str, end: str):
    """Fetch the documents of the days of [start, end) from the ``url`` template, one task per day."""
    register(spark)
    return spark.read.format("daily_feed").option("url", url).option("start", start).option("end", end).load()
