"""Reports on the contact graph."""

from __future__ import annotations

import datetime as dt

from pigeon.plans import network
from tests.conftest import write_tables


def test_sizes_of_large_and_small_components(spark, scratch):
    ddl = (
        "content string, country string, recipient string, sender string, timestamp string, "
        "source_file string, record_no int, landed_at timestamp"
    )
    pairs = [("11", "12"), ("12", "13"), ("14", "13"), ("21", "22"), ("31", "31")]
    rows = [("t", "US", r, s, "1778760000", "f", i, dt.datetime(2026, 5, 14)) for i, (s, r) in enumerate(pairs)]
    write_tables(spark, scratch, {"sms_raw": (rows, ddl)})
    found = {tuple(r) for r in network.contact_graph_components(spark, scratch, large=3).collect()}
    assert found == {(n, "11", 4) for n in ("11", "12", "13", "14")} | {("21", "21", 2), ("22", "21", 2), ("31", "31", 1)}
