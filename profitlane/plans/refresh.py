"""The daily profit and loss kept current by runs that each take only new exports.

The raw tables and ``daily_finance`` are stored by month. A run merges the exports it hasn't
seen into the months they touch, finds the days whose inputs changed, and computes those days
again from the stored tables. Everything else stays as it is.

A run first notes the changed days, then merges, then writes the days, and records its exports
last. If it stops in between, the next run finds the same exports unrecorded and the days
noted, and brings both to an end.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from profitlane.functions.parsing import parse_iso_date, parse_polish_date
from profitlane.operators.calendar import month_start
from profitlane.operators.merge import match_keys
from profitlane.plans import clean, ingest, marts
from profitlane.session import work_dir
from profitlane.sources.exports import SALES_RAW_COLUMNS
from profitlane.sources.monthly import MonthTable, months_of
from profitlane.sources.sheet_files import read_named_sheets, read_sales_sheets

DAILY_FINANCE_SCHEMA = StructType([StructField(c, DateType() if c == "date" else LongType() if c in ("shipments", "orders", "products_sold") else DoubleType())
                                   for c in marts.DAILY_FINANCE_COLUMNS])
#: Rows of a run's record: the exports it finished, and the days it noted as changed.
RECORD = StructType([StructField("run", StringType()), StructField("sheet", StringType()), StructField("export_id", LongType()), StructField("date", DateType())])


def purchase_month(rows: DataFrame) -> DataFrame:
    """Raw order lines with the month of their purchase. An unreadable time fails the job."""
    return rows.withColumn("month", month_start(parse_polish_date("purchase_datetime_raw", strict=True)))


@dataclass
class RawSheet:
    """How one sheet is merged: the stored columns, the month of a row, the day it counts for, and what makes it new."""

    schema: StructType
    merge: Callable[[DataFrame, DataFrame | None], DataFrame]
    with_month: Callable[[DataFrame], DataFrame]
    day: Callable[[], F.Column]
    identity: tuple[str, ...]


SHEETS = {
    "sales": RawSheet(ingest.SALES_STORED_SCHEMA, ingest.merge_sales, purchase_month,
                      lambda: parse_polish_date("purchase_datetime_raw", strict=True), SALES_RAW_COLUMNS),
    "ads": RawSheet(ingest.ADS_RAW_SCHEMA, ingest.ingest_ads, lambda rows: rows.withColumn("month", month_start(parse_iso_date("data"))),
                    lambda: parse_iso_date("data"), ("data",)),
    "shipping": RawSheet(ingest.LEDGER_RAW_SCHEMA, ingest.ingest_shipping, lambda rows: rows.withColumn("month", month_start(F.to_date("date_time"))),
                         lambda: F.to_date("date_time"), ("row_hash",)),
}


def merge_by_month(table: MonthTable, sheet: RawSheet, exports: DataFrame, note: Callable[[DataFrame], None] | None = None) -> list:
    """Merge ``exports`` into the months they hold rows for; returns these months.

    ``note`` gets the rows that the table doesn't hold yet as they are, before anything is written.
    """
    staged = work_dir(table.spark, "batch")
    sheet.with_month(sheet.merge(exports, None)).write.parquet(staged)
    batch = table.spark.read.schema(table.schema).parquet(staged)
    months = months_of(batch)
    if not months:
        return []
    before = table.read(months)
    if note:
        note(match_keys(batch, before, sheet.identity, "left_anti"))
    columns = sheet.schema.fieldNames()
    table.replace(sheet.with_month(sheet.merge(exports.limit(0), before.select(*columns), batch.select(*columns))))
    return months


class FinanceRefresh:
    """Stored tables of one refresh below ``root``; the master sheets come with each run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.raw = {name: MonthTable(spark, f"{self.root}/{name}_raw", sheet.schema) for name, sheet in SHEETS.items()}
        self.daily = MonthTable(spark, f"{self.root}/daily_finance", DAILY_FINANCE_SCHEMA)
        self._records = MonthTable(spark, f"{self.root}/records", RECORD)

    def _record(self, rows: DataFrame) -> None:
        rows = rows.select(*[F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RECORD])
        rows.withColumn("month", F.lit(None).cast("date")).write.mode("append").partitionBy("month").parquet(self._records.path)

    def new_exports(self, name: str, exports: DataFrame) -> DataFrame:
        """The rows of exports that no finished run has taken."""
        known = self._records.read().where(F.col("sheet") == name).select("export_id").distinct()
        return exports.join(known, "export_id", "left_anti")

    def run(self, exports: dict[str, DataFrame], product_sheet: DataFrame, fx_sheet: DataFrame) -> int:
        """Take in new exports (by sheet: sales, ads, shipping); returns how many there were.

        Without new exports nothing is written.
        """
        run = uuid.uuid4().hex
        new = {name: self.new_exports(name, rows) for name, rows in exports.items()}
        taken = [(run, name, r[0]) for name, rows in new.items() for r in rows.select("export_id").distinct().collect()]
        if not taken:
            return 0
        for name, rows in new.items():
            sheet = SHEETS[name]

            def note(changed: DataFrame) -> None:
                days = changed.select(sheet.day().alias("date"))
                if name == "shipping":  # a label can move its whole order to another day
                    orders = clean.label_rows(changed).select("order_id")
                    labels = clean.label_rows(self.raw[name].read()).join(orders.distinct(), "order_id", "left_semi")
                    days = days.unionByName(labels.select(F.to_date("date_time").alias("date")))
                self._record(days.distinct().withColumn("run", F.lit(run)))

            merge_by_month(self.raw[name], sheet, rows, note)
        self._refresh_days(clean.products_clean(product_sheet), clean.fx_monthly(fx_sheet))
        self._record(self.spark.createDataFrame(taken, "run string, sheet string, export_id long"))
        return len(taken)

    def _refresh_days(self, products: DataFrame, fx: DataFrame) -> None:
        """Compute the days again that unfinished runs have noted."""
        records = self._records.read()
        finished = records.where("sheet is not null").select("run").distinct()
        days = records.where("sheet is null").join(finished, "run", "left_anti").select("date").distinct()
        months = months_of(days.withColumn("month", month_start("date")))
        on_days = lambda rows: match_keys(rows, days, ["date"], "left_semi")
        lines = marts.typed_sales_lines(self.raw["sales"].read(months))
        lines = on_days(lines.withColumn("date", F.col("order_date"))).drop("date")
        ledger = self.raw["shipping"].read()
        settled = on_days(self.raw["shipping"].read(months).withColumn("date", F.to_date("date_time"))).drop("date")
        labels = clean.label_rows(ledger)
        orders = on_days(labels.withColumn("date", F.to_date("date_time"))).select("order_id").distinct()
        by_order = clean.shipping_by_order(labels.join(orders, "order_id", "left_semi"))
        fresh = marts.daily_finance(marts.typed_line_profit(lines, products), clean.ads_clean(self.raw["ads"].read(months)), fx,
                                    marts.typed_shipping_daily(settled, fx), marts.labels_daily(by_order, fx))
        self.daily.replace_days(fresh.withColumn("month", month_start("date")), days, "date")

    def daily_finance(self) -> DataFrame:
        return self.daily.read().select(*marts.DAILY_FINANCE_COLUMNS)


def refresh_from_files(refresh: FinanceRefresh, folder: str) -> int:
    """Take in the sheet files below ``folder`` that no earlier run has taken; returns how many exports.

    Exports lie in the subfolders sales, ads and shipping, the master sheets in products and rates.
    """
    spark = refresh.spark
    exports = {"sales": read_sales_sheets(spark, f"{folder}/sales"), "ads": read_named_sheets(spark, f"{folder}/ads"),
               "shipping": read_named_sheets(spark, f"{folder}/shipping")}
    return refresh.run(exports, *[read_named_sheets(spark, f"{folder}/{name}", exports=False) for name in ("products", "rates")])
