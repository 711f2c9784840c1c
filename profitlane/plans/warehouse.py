"""The warehouse graph: raw exports to clean tables to marts, built lazily.

``Warehouse`` holds the five inputs (three sheet-export tables and two
master sheets) and exposes every derived table as a lazily built DataFrame,
so one query plan covers whatever a caller asks for and Catalyst prunes the
rest. ``materialize`` writes raw and clean tables to a :class:`TableStore`
and returns a warehouse that reads them back, which cuts the lineage before
the marts when several of them are produced in one job.

With ``by`` the exports carry further key columns, such as the sales channel, and
``daily_finance`` and ``product_profit`` hold the rows of every channel.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from profitlane.plans import clean, ingest, marts
from profitlane.sources.exports import read_table

INPUT_TABLES = ("sales_export", "ads_export", "shipping_export", "product_sheet", "fx_sheet")


@dataclass
class Warehouse:
    spark: SparkSession
    sales_export: DataFrame | None = None
    ads_export: DataFrame | None = None
    shipping_export: DataFrame | None = None
    product_sheet: DataFrame | None = None
    fx_sheet: DataFrame | None = None
    revenue_rate: Decimal = marts.DEFAULT_REVENUE_RATE
    stored: dict[str, DataFrame] = field(default_factory=dict)
    by: tuple[str, ...] = ()

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, **kw) -> Warehouse:
        """Inputs read from ``<tables_dir>/<name>.parquet``."""
        return cls(spark, **{n: read_table(spark, tables_dir, n) for n in INPUT_TABLES}, **kw)

    def _get(self, name: str, build) -> DataFrame:
        if name in self.stored:
            return self.stored[name]
        return build()

    # raw tables
    @cached_property
    def sales_raw(self) -> DataFrame:
        return self._get("sales_raw", lambda: ingest.ingest_sales(self.sales_export, self.by))

    @cached_property
    def ads_raw(self) -> DataFrame:
        return self._get("ads_raw", lambda: ingest.ingest_ads(self.ads_export, by=self.by))

    @cached_property
    def shipping_raw(self) -> DataFrame:
        return self._get("shipping_raw", lambda: ingest.ingest_shipping(self.shipping_export, by=self.by))

    @cached_property
    def ledger_costs(self) -> DataFrame:
        """The raw ledger with the columns of shipping costs only; settlements and labels share this one merge."""
        merge = lambda: ingest.merged_ledger(self.shipping_export, clean.LEDGER_COST_COLUMNS, self.by)
        return self._get("ledger_costs", lambda: self._get("shipping_raw", merge))

    # clean tables
    @cached_property
    def fx_monthly(self) -> DataFrame:
        return self._get("fx_monthly", lambda: clean.fx_monthly(self.fx_sheet))

    @cached_property
    def fx_daily(self) -> DataFrame:
        return self._get("fx_daily", lambda: clean.fx_daily(self.fx_monthly))

    @cached_property
    def products(self) -> DataFrame:
        return self._get("products_clean", lambda: clean.products_clean(self.product_sheet))

    @cached_property
    def ads_clean(self) -> DataFrame:
        return self._get("ads_clean", lambda: clean.ads_clean(self.ads_raw, self.by))

    @cached_property
    def shipping_by_order(self) -> DataFrame:
        return self._get("shipping_by_order", lambda: clean.shipping_by_order(self.ledger_costs, by=self.by))

    # marts (typed = decimal money, used between marts)
    @cached_property
    def lines_typed(self) -> DataFrame:
        return self._get("lines_typed", lambda: marts.typed_sales_lines(self.sales_raw, by=self.by))

    @cached_property
    def sales_lines(self) -> DataFrame:
        return marts.sales_lines(self.lines_typed)

    @cached_property
    def line_profit_typed(self) -> DataFrame:
        return self._get("line_profit_typed", lambda: marts.typed_line_profit(self.lines_typed, self.products, self.revenue_rate, self.by))

    @cached_property
    def line_profit(self) -> DataFrame:
        return marts.line_profit(self.line_profit_typed)

    @cached_property
    def shipping_daily_typed(self) -> DataFrame:
        return marts.typed_shipping_daily(self.ledger_costs, self.fx_monthly, by=self.by)

    @cached_property
    def shipping_daily(self) -> DataFrame:
        return marts.shipping_daily(self.ledger_costs, self.fx_monthly)

    @cached_property
    def labels_daily(self) -> DataFrame:
        return marts.labels_daily(self.shipping_by_order, self.fx_monthly, self.by)

    @cached_property
    def daily_finance(self) -> DataFrame:
        return marts.daily_finance(self.line_profit_typed, self.ads_clean, self.fx_monthly,
                                   self.shipping_daily_typed, self.labels_daily, by=self.by)

    @cached_property
    def product_profit(self) -> DataFrame:
        return marts.product_profit(self.line_profit_typed, self.shipping_daily_typed, self.by)

    @cached_property
    def product_profit_daily(self) -> DataFrame:
        return marts.product_profit_daily(self.product_profit)

    def with_stored(self, tables: dict[str, DataFrame]) -> Warehouse:
        """A copy whose named tables are replaced by the given (stored) frames."""
        return Warehouse(self.spark, self.sales_export, self.ads_export, self.shipping_export,
                         self.product_sheet, self.fx_sheet, self.revenue_rate, {**self.stored, **tables}, self.by)
