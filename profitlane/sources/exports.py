"""Sheet exports: fixed schemas and readers.

An export table holds many sheet snapshots, one per ``export_id``, each
stamped with its ``exported_at`` (UTC) and each row with its 1-based
``row_no`` inside the file. Every sheet cell is text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from profitlane.functions.cells import select_by_letters

EXPORT_META = ("export_id", "exported_at", "row_no")

# Sales sheet columns in sheet order, with the spreadsheet letter each one is
# read from in a full sheet export.
SALES_SHEET_LETTERS = {
    "A": "order_id",
    "D": "quantity_raw",
    "E": "product_name_raw",
    "F": "sku_raw",
    "G": "purchase_datetime_raw",
    "H": "order_status_raw",
    "AH": "item_price_eur_raw",
    "AR": "customer_shipping_eur_raw",
}
SALES_COLUMNS = tuple(SALES_SHEET_LETTERS.values())
SALES_KEY = ("order_id", "sku_raw", "purchase_datetime_raw")
SALES_PAYLOAD = tuple(c for c in SALES_COLUMNS if c not in SALES_KEY)
# Column order of the stored raw order-line table.
SALES_RAW_COLUMNS = (
    "order_id", "sku_raw", "product_name_raw", "quantity_raw", "item_price_eur_raw",
    "customer_shipping_eur_raw", "order_status_raw", "purchase_datetime_raw",
)

# The ads sheet header, already in canonical form.
ADS_COLUMNS = (
    "data", "wydatek_eur", "sprzedaz_bazowa_eur", "roas", "acos",
    "zamowienia", "produkty", "wyswietlenia", "klikniecia",
)
ADS_KEY_CANDIDATES = ("data", "date")

# The 23 ledger fields of the payment-ledger sheet, in sheet order (also the
# order in which they are fingerprinted).
LEDGER_COLUMNS = (
    "date_time", "transaction_type", "related_id", "order_id", "order_item_id", "sku",
    "sku_id", "quantity", "ship_city", "ship_state", "retail_price", "platform_discount",
    "seller_discount", "service_fee_tax_incl", "platform_incentive", "subtotal", "shipping",
    "platform_incentive_shipping", "product_tax", "shipping_tax", "others", "total", "currency",
)
LEDGER_BIGINT_COLUMNS = (
    "sku_id", "quantity", "retail_price", "platform_discount", "seller_discount",
    "service_fee_tax_incl", "platform_incentive", "subtotal", "shipping",
    "platform_incentive_shipping", "product_tax", "shipping_tax", "others", "total",
)


def export_schema(cells: tuple[str, ...]) -> StructType:
    """All-text schema of an export's cells plus the export metadata."""
    return StructType(
        [StructField(c, StringType(), True) for c in cells]
        + [StructField("export_id", LongType(), True),
           StructField("exported_at", TimestampType(), True),
           StructField("row_no", IntegerType(), True)]
    )


SALES_EXPORT_SCHEMA = export_schema(SALES_COLUMNS)
ADS_EXPORT_SCHEMA = export_schema(ADS_COLUMNS)
LEDGER_EXPORT_SCHEMA = export_schema(LEDGER_COLUMNS)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def sales_from_sheet(sheet: DataFrame) -> DataFrame:
    """The eight sales columns of a full sheet export, picked by letter.

    ``sheet`` holds the sheet's columns in order, optionally followed by the
    export metadata columns, which are kept.
    """
    return select_by_letters(sheet, SALES_SHEET_LETTERS, keep=EXPORT_META)
