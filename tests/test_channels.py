"""Channels in one warehouse against a warehouse per channel."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from profitlane.plans import ingest
from tests.test_jobs import SALES_SCHEMA, sales_row


def test_one_order_id_in_two_channels_stays_two_lines(spark):
    # Made-up orders: both channels number theirs alike.
    exports = lambda channel, status, n: spark.createDataFrame([sales_row("PO-1", status, "1,00 €", n, n, 1)], SALES_SCHEMA).withColumn("channel", F.lit(channel))
    stored = ingest.merge_sales(exports("market", "Pending", 1).unionByName(exports("shop", "Pending", 1)), by=("channel",))
    merged = ingest.merge_sales(exports("shop", "Shipped", 2), stored, by=("channel",))
    assert sorted((r["channel"], r["order_status_raw"], r["ingested_at"] > dt.datetime(2000, 1, 1)) for r in merged.collect()) == [
        ("market", "Pending", True), ("shop", "Shipped", True)]
