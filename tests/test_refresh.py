"""Tables stored by month, and the refresh that takes only new exports. Orders are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from profitlane.plans import refresh
from profitlane.plans.warehouse import Warehouse
from profitlane.queries import of_period
from tests.test_jobs import sales_row


def files(path):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def line(order_id, bought, status, export_id, hour):
    row = list(sales_row(order_id, status, "10,00 €", export_id, hour, 1))
    row[4] = bought
    return tuple(row)


def test_refresh_equals_a_full_run(spark, small_dir):
    full = Warehouse.from_tables(spark, small_dir)
    exports = {"sales": full.sales_export, "ads": full.ads_export, "shipping": full.shipping_export}
    cutoff = full.sales_export.agg(F.percentile_approx("exported_at", 0.7)).first()[0]
    job = refresh.FinanceRefresh(spark, tempfile.mkdtemp(prefix="run-"))
    early = {name: rows.where(F.col("exported_at") < F.lit(cutoff)) for name, rows in exports.items()}
    taken = job.run(early, full.product_sheet, full.fx_sheet)
    part = Warehouse(spark, *early.values(), full.product_sheet, full.fx_sheet)
    for wh, more in ((part, None), (full, exports)):
        if more:
            taken += job.run(more, full.product_sheet, full.fx_sheet)
        got, want = ({r["date"]: r for r in df.collect()} for df in (job.daily_finance(), wh.daily_finance))
        assert got.keys() == want.keys()
        for day, row in want.items():
            assert list(got[day]) == [pytest.approx(x) if isinstance(x, float) else x for x in row]
    assert taken == sum(rows.select("export_id").distinct().count() for rows in exports.values())
    before = files(job.root)
    assert job.run(exports, full.product_sheet, full.fx_sheet) == 0 and files(job.root) == before


def test_exports_of_a_period_are_found_by_a_range_of_times(spark):
    times = [dt.datetime(2025, 3, 31, 23, 59, 59, 999999), dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 30, 23, 59, 59, 999999), dt.datetime(2025, 5, 1),
             dt.datetime(2025, 6, 30, 12), dt.datetime(2025, 7, 1)]
    path = tempfile.mkdtemp(prefix="run-") + "/exports"
    spark.createDataFrame(list(enumerate(times)), "export_id long, exported_at timestamp").write.parquet(path)
    for unit, want in (("month", [1, 2]), ("quarter", [1, 2, 3, 4])):
        found = of_period(spark.read.parquet(path), unit, dt.date(2025, 4, 1))
        assert sorted(r["export_id"] for r in found.collect()) == want
        pushed = found._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(exported_at" in pushed and "LessThan(exported_at" in pushed
