"""Named queries over a folder of input tables.

Each function takes a session and the folder holding the input Parquet
tables (``sales_export``, ``ads_export``, ``shipping_export``,
``product_sheet``, ``fx_sheet``) and returns a DataFrame. Read-only
queries return lazy plans; jobs that write tables (ingests, refreshes,
publishing) run their writes under a fresh folder below the session's
``spark.checkpoint.dir`` and return what they report.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlane.operators.calendar import month_start
from profitlane.plans import  checks, clean, ingest, marts, refresh, reports
from profitlane.plans.warehouse import Warehouse
from profitlane.session import configure, work_dir
from profitlane.sources.exports import read_table
from profitlane.sources.store import TableStore


def warehouse(spark: SparkSession, tables_dir: str, revenue_rate: Decimal = marts.DEFAULT_REVENUE_RATE) -> Warehouse:
    """The lazily built warehouse over the input tables in ``tables_dir``."""
    return Warehouse.from_tables(configure(spark), tables_dir, revenue_rate=revenue_rate)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(configure(spark), tables_dir, name)


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, work_dir(spark, label))


def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a table in full, publish it under its name, and return the stored rows."""
    store = _store(spark, name)
    path = store.write(name, df)
    store.publish(name)
    return spark.read.parquet(path)


# ------------------------------------------------------------ raw tables


def _periods(unit: str, *exports: DataFrame) -> list[dt.date]:
    """First days of the calendar periods in which the exports were made, in order."""
    found = {r[0] for rows in exports for r in rows.select(F.trunc("exported_at", unit)).distinct().collect()}
    return sorted(found)


def of_period(exports: DataFrame, unit: str, first: dt.date) -> DataFrame:
    """The exports made in the month or quarter that starts on ``first``.

    Asking for a range of times lets Spark skip the parts of the files that hold only other periods.
    """
    start, made = F.lit(first), F.col("exported_at")
    return exports.where((made >= start) & (made < F.add_months(start, {"month": 1, "quarter": 3}[unit])))


def scheduled_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily profit and loss after each quarter's exports: its days, revenue and profit."""
    sheets = {name: _table(spark, tables_dir, f"{name}_export") for name in refresh.SHEETS}
    masters = [_table(spark, tables_dir, name) for name in ("product_sheet", "fx_sheet")]
    job, report = refresh.FinanceRefresh(spark, work_dir(spark, "scheduled_refresh")), []
    for quarter in _periods("quarter", *sheets.values()):
        of_quarter = {name: of_period(rows, "quarter", quarter) for name, rows in sheets.items()}
        exports = job.run(of_quarter, *masters)
        report.append((quarter, exports, *job.daily_finance().agg(F.count("*"), F.sum("revenue_pln"), F.sum("profit_pln_final")).first()))
    return spark.createDataFrame(report, "quarter date, exports long, days long, revenue_pln double, profit_pln_final double")


# ---------------------------------------------------------- clean tables

def fx_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per month with its EUR to PLN rate, as a stored table."""
    return _written(spark, "fx_monthly", warehouse(spark, tables_dir).fx_monthly)


def fx_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's usable rate for every day of it, as a stored table."""
    return _written(spark, "fx_daily", warehouse(spark, tables_dir).fx_daily)


def products_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per SKU with its unit cost, as a stored table."""
    return _written(spark, "products_clean", warehouse(spark, tables_dir).products)


def ads_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per ad day, as a stored table."""
    return _written(spark, "ads_clean", warehouse(spark, tables_dir).ads_clean)


def shipping_by_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label spend per order, as a stored table."""
    return _written(spark, "shipping_by_order", warehouse(spark, tables_dir).shipping_by_order)


# ----------------------------------------------------------------- marts

def sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order lines with line revenue in EUR."""
    return warehouse(spark, tables_dir).sales_lines


def line_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost of goods, profit and margin per order line in PLN."""
    return warehouse(spark, tables_dir).line_profit


def shipping_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).shipping_daily


def labels_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).labels_daily


def daily_finance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily profit and loss per sales day, published as ``daily_finance``."""
    return _written(spark, "daily_finance", warehouse(spark, tables_dir).daily_finance)


def product_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).product_profit


def product_profit_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit per product and day, published as ``product_profit_daily``."""
    return _written(spark, "product_profit_daily", warehouse(spark, tables_dir).product_profit_daily)


def latest_sales_month(wh: Warehouse) -> dt.date | None:
    """First day of the month of the newest order date (one aggregate row); None without dated lines."""
    return wh.lines_typed.agg(F.max(month_start("order_date"))).collect()[0][0]


def daily_sales_as_of(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Daily sales from the exports received up to ``cutoff`` (default: all of them)."""
    spark = configure(spark)
    exports = _table(spark, tables_dir, "sales_export")
    if cutoff is not None:
        exports = exports.filter(F.col("exported_at") <= F.lit(cutoff))
    products = clean.products_clean(_table(spark, tables_dir, "product_sheet"))
    raw = ingest.ingest_sales(exports)
    return marts.daily_sales(marts.typed_line_profit(marts.typed_sales_lines(raw), products))


# -------------------------------------------------------------- channels


# --------------------------------------------------------------- reports

def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products with common orders, to plan bundles and ads."""
    return reports.products_bought_together(warehouse(spark, tables_dir).sales_raw)


def month_close_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, what late and corrected lines changed after the month was closed."""
    return reports.month_close_changes(_table(spark, tables_dir, "sales_export"))


def order_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.order_profit(wh.line_profit_typed, wh.shipping_by_order, wh.fx_monthly)


def shipping_paid_vs_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.shipping_paid_vs_labels(wh.lines_typed, wh.shipping_by_order)


def status_revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.status_revenue_daily(warehouse(spark, tables_dir).lines_typed)


def cancellation_rate_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cancellation_rate_by_sku(warehouse(spark, tables_dir).lines_typed)


def return_label_cost_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.return_label_cost_by_month(warehouse(spark, tables_dir).shipping_raw)


def ads_efficiency_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    fin = marts.daily_finance(wh.line_profit_typed, wh.ads_clean, wh.fx_monthly, wh.shipping_daily_typed,
                              wh.labels_daily, with_revenue_eur=True)
    return reports.ads_efficiency_daily(fin)


def ads_reported_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.ads_reported_vs_actual(wh.ads_clean, wh.line_profit_typed)


def product_lifetime_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_lifetime_profit(warehouse(spark, tables_dir).product_profit)


def loss_making_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    pp = warehouse(spark, tables_dir).product_profit
    return reports.loss_making_products(reports.product_lifetime_profit(pp))


def abc_product_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.abc_product_classes(warehouse(spark, tables_dir).line_profit_typed)


def revenue_fx_basis_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.revenue_fx_basis_gap(wh.line_profit_typed, wh.fx_monthly)


def order_settlement_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.order_settlement_reconciliation(wh.line_profit_typed, wh.shipping_raw)


def sales_by_ship_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_by_ship_state(warehouse(spark, tables_dir).shipping_raw)


def label_cost_per_shipment_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.label_cost_per_shipment_monthly(wh.shipping_by_order, wh.labels_daily)


def monthly_finance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_finance(warehouse(spark, tables_dir).daily_finance)


def ads_spend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly ad spend next to monthly revenue, with the ad share of revenue."""
    wh = warehouse(spark, tables_dir)
    return reports.ads_spend_by_month(wh.ads_clean, wh.lines_typed, wh.fx_monthly, wh.revenue_rate)


def payout_statement_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly charges and payouts of the platform, fees and taxes included."""
    return reports.payout_statement_monthly(warehouse(spark, tables_dir).shipping_raw)


def product_settled_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit per product by what the platform settled, fees, refunds and labels included."""
    wh = warehouse(spark, tables_dir)
    return reports.product_settled_profit(wh.shipping_raw, wh.fx_monthly, wh.products)


def product_margin_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly margin per SKU and its change against the SKU's previous month."""
    return reports.product_margin_trend(warehouse(spark, tables_dir).product_profit)


def weekly_finance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily profit and loss rolled up to ISO weeks starting on Monday."""
    return reports.weekly_finance(warehouse(spark, tables_dir).daily_finance)


def top_products_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_products_daily(warehouse(spark, tables_dir).product_profit, k)


def top_products_overall(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return reports.top_products_overall(warehouse(spark, tables_dir).product_profit, k)


# ---------------------------------------------------------------- audits


# ---------------------------------------------------------------- checks

def qa_cogs_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return checks.qa_cogs_completeness(wh.lines_typed, wh.products)


def qa_fx_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.qa_fx_coverage(warehouse(spark, tables_dir).shipping_daily)


def qa_ads_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.qa_ads_profile(warehouse(spark, tables_dir).ads_clean)


def qa_sales_fx_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return checks.qa_sales_fx_coverage(wh.line_profit_typed, wh.fx_monthly)


def qa_master_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.qa_master_duplicates(_table(spark, tables_dir, "product_sheet"),
                                       _table(spark, tables_dir, "fx_sheet"))


def qa_invalid_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.qa_invalid_quantities(warehouse(spark, tables_dir).sales_raw)


def qa_unparsed_ledger_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.qa_unparsed_ledger_values(_table(spark, tables_dir, "shipping_export"))


def qa_label_amount_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.qa_label_amount_bands(warehouse(spark, tables_dir).shipping_raw)


def qa_orders_without_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return checks.qa_orders_without_labels(wh.lines_typed, wh.shipping_by_order)


def qa_ledger_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.qa_ledger_edits(warehouse(spark, tables_dir).shipping_raw)


def qa_sku_case_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return checks.qa_sku_case_mismatch(wh.lines_typed, wh.products)


def qa_sku_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.qa_sku_name_variants(warehouse(spark, tables_dir).lines_typed)


def qa_ads_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.qa_ads_restatements(_table(spark, tables_dir, "ads_export"))


# ----------------------------------------------------------- approximate
