"""The three export merges against an independent DuckDB statement of them."""

from __future__ import annotations

import pytest

import profitlane.queries as q
from profitlane.plans.warehouse import Warehouse


def test_daily_finance_merges_the_ledger_once(spark, small_dir):
    """Settlements and labels read the same shuffled merge of the ledger exports."""
    finance = Warehouse.from_tables(spark, small_dir).daily_finance
    finance.collect()
    plan = finance._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    ledger_scans = [line for line in plan.splitlines() if "FileScan" in line and "transaction_type" in line]
    assert len(ledger_scans) == 1
