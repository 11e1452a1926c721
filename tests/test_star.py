"""Groups over long chains and typed staging, on made-up rows."""

from __future__ import annotations

import datetime as dt
from tidewater.operators.groups import linked_groups


def test_long_chains_form_one_group(spark):
    chain = [(node, f"m{node + step}") for node in range(40) for step in (0, 1)]
    rows = linked_groups(spark.createDataFrame([*chain, (90, "x"), (95, "x"), (99, "y")], "node long, mark string")).collect()
    assert dict(map(tuple, rows)) == {**{node: 0 for node in range(40)}, 90: 90, 95: 90, 99: 99}
    assert linked_groups(spark.createDataFrame([], "node long, mark string")).count() == 0
