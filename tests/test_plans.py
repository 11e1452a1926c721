"""Physical plans: built-in expressions only, no cartesian products, filters pushed into scans."""

from __future__ import annotations

import os
import re

import pytest

from tests.conftest import data_dir
from tidewater.plans import clickstream, order_events, retail, topics
from tidewater.plans.common import utc


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_versions_read_only_the_columns_they_need(spark):
    plan = _plan(retail.product_revenue_report(spark, os.path.join(data_dir(), "sf0.01")))
    scans = [set(re.findall(r"(\w+)#", columns)) for columns in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]
    assert sorted(scans, key=len) == [{"sk", "uploaded_at", "bk"}, {"sk", "uploaded_at", "product", "amount", "price", "discount"}]


@pytest.mark.parametrize("job", [clickstream.daily_summary, order_events.current_events, topics.recent_errors], ids=lambda j: j.__name__)
def test_each_message_is_parsed_once(spark, job):
    plan = job(spark, os.path.join(data_dir(), "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
