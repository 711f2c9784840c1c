"""Streams and batch jobs that share a table (made-up orders)."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import pytest

from profitlane.plans import checks, ingest
from profitlane.sources.exports import ADS_COLUMNS, LEDGER_COLUMNS
from profitlane.sources.store import TableStore


def test_ledger_rows_with_equal_fingerprints_count_once(spark):
    # The two rows differ, but joined by the separator their cells read the same.
    row = lambda city, state, n: tuple({"ship_city": city, "ship_state": state, "total": "-100", "order_id": "PO-1"}.get(c) for c in LEDGER_COLUMNS) + (n, dt.datetime(2025, 1, n), 1)
    schema = ", ".join(f"{c} string" for c in LEDGER_COLUMNS) + ", export_id bigint, exported_at timestamp, row_no int"
    rows = ingest.ingest_shipping(spark.createDataFrame([row("A|B", "C", 1), row("A", "B|C", 2)], schema)).collect()
    assert [(r["ship_city"], r["ship_state"], r["total"], r["ingested_at"]) for r in rows] == [("A|B", "C", -100, dt.datetime(2025, 1, 2))]


def test_most_frequent_listing_title_ignores_lines_without_one(spark):
    lines = spark.createDataFrame([("S", "Lamp"), ("S", "Lamp"), ("S", "Light"), ("S", None), ("S", None), ("S", None), ("T", "Mug")], "sku string, product_name string")
    assert [tuple(r) for r in checks.qa_sku_name_variants(lines).collect()] == [("S", 2, 6, "Lamp")]


def test_only_the_wanted_keys_of_a_table_are_merged(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-"))
    rows = lambda *values: spark.createDataFrame(list(values), "k string, v string, ingested_at long")
    store.write("t", rows(("a", "old", 1), ("b", "old", 1)))
    for n, row in enumerate([("a", "new", 2), ("b", "new", 2), ("a", "newest", 3)]):
        store.add_changes("t", rows(row), f"{n:016x}", {"keys": ["k"], "version": ["ingested_at"]})
    for most in (9, 0):  # from the changes, and from a new version
        got = store.merged("t", most, lambda part: part.where("k = 'a'")).collect()
        assert [tuple(r) for r in got] == [("a", "newest", 3)]
    assert sorted(r["v"] for r in store.read("t").collect()) == ["new", "newest"]


def test_an_ads_export_is_merged_in_one_task(spark):
    cells = ", ".join(f"'1' AS {c}" for c in ADS_COLUMNS if c != "data")
    days = "VALUES ('2026-01-01', 1, 1), ('2026-01-02', 1, 2), ('2026-01-03', 2, 1), ('2026-01-03', 2, 2), ('2026-01-01', 3, 1) AS t(data, export_id, row_no)"
    rows = spark.sql(f"SELECT data, {cells}, CAST(export_id AS long), TIMESTAMP'2026-02-01' AS exported_at, row_no FROM {days}")
    merged = ingest.ingest_ads(rows.coalesce(1), cleaned=True)
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["data"] for r in merged.collect()) == ["2026-01-01", "2026-01-02"]
