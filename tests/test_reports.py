"""Reports on small made-up orders, with their results written by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import tempfile
from decimal import Decimal

import pytest

from profitlane.plans import checks, reports
from profitlane.sources.exports import LEDGER_COLUMNS, LEDGER_EXPORT_SCHEMA
from tests.test_jobs import SALES_SCHEMA, sales_row


def test_products_bought_together(spark):
    lines = [("1", "a"), ("1", "b"), ("1", "b"), ("1", None), ("2", "a"), ("2", "b"), ("2", "B"), ("3", "a"), ("4", None), (None, "a"), (None, "b")]
    got = reports.products_bought_together(spark.createDataFrame(lines, "order_id string, sku_raw string")).collect()
    assert {tuple(r) for r in got} == {("a", "b", 2, 3, 2, 2 * 4 / 6), ("B", "a", 1, 1, 3, 4 / 3), ("B", "b", 1, 1, 2, 2.0)}


def test_abc_classes_over_many_ranges(spark):
    draw = random.Random(1)
    revenue = {f"s{k:03}": Decimal(draw.choice([1, 5, 5, 80])) for k in range(300)}
    lines = [(sku, part) for sku, of in revenue.items() for part in (of - 1, Decimal(1))] + [(None, Decimal(7)), ("none", None)]
    got = reports.abc_product_classes(spark.createDataFrame(lines, "sku string, revenue_pln decimal(30,6)").repartition(7)).collect()
    order = sorted(revenue, key=lambda s: (-revenue[s], s))
    sums, total = list(itertools.accumulate(revenue[s] for s in order)), sum(revenue.values())
    found = {r["sku"]: r for r in got}
    assert found.pop("none")["rank"] == 301 and len(found) == 300
    for rank, (sku, running) in enumerate(zip(order, sums), 1):
        row, before = found[sku], float(running - revenue[sku]) / float(total)
        assert (row["rank"], row["cumulative_share"]) == (rank, pytest.approx(float(running / total)))
        assert row["class"] == ("A" if before < 0.8 - 1e-9 else "B" if before < 0.95 - 1e-9 else "C")


def test_month_close_tells_late_from_corrected_lines(spark):
    def line(order_id, price, export_id, when, bought="31 gru. 2025, 23:48 CET(UTC+1)"):
        row = list(sales_row(order_id, "Pending", price, export_id, 1, 1))
        row[4], row[-2] = bought, dt.datetime.fromisoformat(when)
        return tuple(row)

    rows = [line("same", "10,00 €", 1, "2025-12-20"), line("same", "10,00 €", 2, "2026-02-01"), line("changed", "10,00 €", 1, "2025-12-20"),
            line("changed", "11,00 €", 2, "2026-01-03 23:59:59"), line("changed", "8,50 €", 3, "2026-01-04"), line("late", "4,00 €", 3, "2026-01-04"),
            line("no date", "4,00 €", 3, "2026-01-04", None), line("next", "1,00 €", 3, "2026-01-05", "1 sty. 2026, 00:10 CET(UTC+1)")]
    got = {str(r[0]): tuple(r)[1:] for r in reports.month_close_changes(spark.createDataFrame(rows, SALES_SCHEMA)).collect()}
    assert got == {"2025-12-01": (21, 1, 4, 1, Decimal("-2.5"), Decimal("22.5")), "2026-01-01": (1, 0, 0, 0, 0, 1)}


def test_unparsed_ledger_cells_are_merged_without_the_rest_of_their_row(spark):
    """Made-up ledger rows; the first two are one row exported twice."""
    rows = [({"order_id": "PO-1", "total": "-8,16", "quantity": "1"}, 1), ({"order_id": " PO-1", "total": "-8,16", "quantity": "1"}, 2),
            ({"order_id": "PO-2", "total": "13,49 EUR", "date_time": "04.01.2025 06:12"}, 2), ({"order_id": "PO-3", "total": "5"}, 2), ({}, 2)]
    cells = [tuple(row.get(c) for c in LEDGER_COLUMNS) + (n, dt.datetime(2025, 1, n), k) for k, (row, n) in enumerate(rows)]
    found = checks.qa_unparsed_ledger_values(spark.createDataFrame(cells, LEDGER_EXPORT_SCHEMA))
    assert sorted((r["column_name"], r["raw_value"]) for r in found.collect()) == [
        ("date_time", "04.01.2025 06:12"), ("total", "-8,16"), ("total", "13,49 EUR")]
    merges = [step for step in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in step]
    assert merges and not any("transaction_type" in step for step in merges)
