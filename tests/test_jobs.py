"""Stored ingest runs on small exports built here (made-up orders)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

import profitlane.queries as q
from profitlane.plans import ingest, marts
from profitlane.session import configure
from profitlane.sources.exports import SALES_COLUMNS

SALES_SCHEMA = ", ".join(f"{c} string" for c in SALES_COLUMNS) + ", export_id bigint, exported_at timestamp, row_no int"


def sales_row(order_id, status, price, export_id, hour, row_no):
    cells = {"order_id": order_id, "quantity_raw": "1", "product_name_raw": "Lampe", "sku_raw": "KT-1",
             "purchase_datetime_raw": "31 gru. 2025, 23:48 CET(UTC+1)", "order_status_raw": status,
             "item_price_eur_raw": price, "customer_shipping_eur_raw": "0"}
    return (*[cells[c] for c in SALES_COLUMNS], export_id, dt.datetime(2025, 12, 14, hour), row_no)


def test_unreadable_price_fails_readers_that_do_not_use_it(spark):
    rows = [sales_row("PO-1", "Pending", "ten euros", 1, 1, 1)]
    lines = marts.typed_sales_lines(ingest.ingest_sales(spark.createDataFrame(rows, SALES_SCHEMA)))
    with pytest.raises(Exception, match="unreadable amount or date: ten euros"):
        lines.count()


def test_wide_sheets_are_cleaned_in_methods_that_java_compiles(spark):
    assert int(configure(spark).conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


@pytest.mark.parametrize("kind", ["sales", "shipping"])
def test_exports_are_merged_into_a_stored_table_with_one_shuffle(spark, small_dir, kind):
    merge = {"sales": ingest.merge_sales, "shipping": ingest.ingest_shipping}[kind]
    exports = spark.read.parquet(f"{small_dir}/{kind}_export.parquet")
    path = tempfile.mkdtemp(prefix="run-") + "/stored"
    merge(exports.where("export_id % 2 = 0")).write.parquet(path)
    both = merge(exports.where("export_id % 2 = 1"), spark.read.parquet(path))
    assert both._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    at_once = merge(exports).select(*both.columns)
    columns = [c for c in both.columns if kind == "sales" or c in ("row_hash", "ingested_at", "total")]
    assert sorted(map(str, both.select(*columns).collect())) == sorted(map(str, at_once.select(*columns).collect()))
