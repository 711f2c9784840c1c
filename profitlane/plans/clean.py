"""Clean tables rebuilt in full from the raw tables and master sheets.

Master sheets (products, monthly rates) must hold one row per key: exact
copies collapse, conflicting copies fail the job. The check is one hash
aggregation per key comparing the smallest and largest cleaned row, and the
failure is raised from inside the plan, so it costs no extra pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlane.functions.cells import clean_cells, integer_or_null, is_digits_text
from profitlane.functions.parsing import MONEY, RATE, parse_decimal_comma, parse_iso_date, parse_month_start
from profitlane.operators.calendar import expand_months_to_days
from profitlane.plans.ingest import SQL_EDGE_SPACE

# Ledger transaction types that are shipping-label purchases, exactly as the
# ledger writes them.
LABEL_TRANSACTION_TYPES = (
    "Shipping label purchase",
    "Shipping label purchase adjustment",
    "Shipping label for return purchase",
)

# Ledger columns from which shipping costs and label spend are computed.
LEDGER_COST_COLUMNS = ("date_time", "transaction_type", "related_id", "order_id", "currency", "shipping", "shipping_tax", "total")

# Constant dimensions of this sales channel.
DEFAULT_CHANNEL = "temu"
DEFAULT_COUNTRY = "de"
DEFAULT_CURRENCY = "eur"

# Label totals whose absolute value lies in [LOST_DECIMAL_LOW, LOST_DECIMAL_HIGH)
# are cents that lost their decimal separator and are divided by 100.
LOST_DECIMAL_LOW = 100
LOST_DECIMAL_HIGH = 100000


def one_row_per_key(df: DataFrame, key: str, values: Sequence[str], what: str) -> DataFrame:
    """Collapse exact copies per ``key``; fail the job on conflicting copies."""
    row = F.struct(*[F.col(c) for c in values])
    agg = df.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    # The check is a filter, not a projected column: a filter stays in every
    # plan (counts included), while an unused column would be pruned away.
    consistent = F.when(
        ~F.col("_lo").eqNullSafe(F.col("_hi")),
        F.raise_error(F.concat(F.lit(f"conflicting {what} rows for "), F.col(key).cast("string"))),
    ).otherwise(F.lit(True))
    return agg.filter(consistent).select(key, *[F.col("_lo." + c).alias(c) for c in values])


def fx_monthly(fx_sheet: DataFrame) -> DataFrame:
    """Typed monthly EUR to PLN rates, one row per month.

    A NULL month drops the row; an unreadable month fails the job; an
    unreadable rate (such as ``n/a``) keeps the row with a NULL rate.
    """
    cols = ["month", "eur_pln_avg", "source", "notes"]
    df = (clean_cells(fx_sheet.select(*cols), cols).filter(F.col("month").isNotNull())
          .withColumn("month_start_date", parse_month_start("month", strict=True)))
    unique = one_row_per_key(df, "month_start_date", cols, "rate sheet")
    return unique.select(
        "month_start_date",
        parse_decimal_comma("eur_pln_avg", RATE).alias("eur_pln_avg"),
        "source", "notes",
    )


def fx_daily(fx_month: DataFrame) -> DataFrame:
    """Each usable monthly rate repeated on every calendar day of its month."""
    usable = fx_month.filter(F.col("eur_pln_avg").isNotNull())
    return expand_months_to_days(usable, "month_start_date").select(
        "date", F.col("eur_pln_avg").alias("eur_pln"))


def products_clean(product_sheet: DataFrame) -> DataFrame:
    """Typed product master, one row per exact, case-sensitive SKU."""
    cols = ["sku_internal", "product_name", "ean", "cogs_pln"]
    df = clean_cells(product_sheet.select(*cols), cols).filter(F.col("sku_internal").isNotNull())
    unique = one_row_per_key(df, "sku_internal", ["product_name", "ean", "cogs_pln"], "product")
    return unique.withColumn("cogs_pln", parse_decimal_comma("cogs_pln", MONEY))


def ads_clean(ads_raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Typed daily ads metrics; rows whose day is not ``YYYY-MM-DD`` are dropped."""
    return ads_raw.select(
        *by,
        parse_iso_date("data").alias("data"),
        parse_decimal_comma("wydatek_eur", MONEY).alias("wydatek_eur"),
        parse_decimal_comma("sprzedaz_bazowa_eur", MONEY).alias("base_sales_eur"),
        parse_decimal_comma("roas", MONEY).alias("roas"),
        parse_decimal_comma("acos", MONEY).alias("acos"),
        integer_or_null("zamowienia", is_digits_text).alias("orders"),
        integer_or_null("produkty", is_digits_text).alias("products"),
        integer_or_null("wyswietlenia", is_digits_text).alias("impressions"),
        integer_or_null("klikniecia", is_digits_text).alias("clicks"),
    ).filter(F.col("data").isNotNull())


def repair_lost_decimals(c: str | Column, lo: int = LOST_DECIMAL_LOW, hi: int = LOST_DECIMAL_HIGH) -> Column:
    """``x / 100`` when ``lo <= |x| < hi``, else ``x``; exact decimal arithmetic."""
    x = (F.col(c) if isinstance(c, str) else c).cast("decimal(20,0)")
    return F.when((F.abs(x) >= lo) & (F.abs(x) < hi), x * F.lit(Decimal("0.01"))).otherwise(x).cast(RATE)


def label_rows(ledger: DataFrame, types: Sequence[str] = LABEL_TRANSACTION_TYPES) -> DataFrame:
    """Label purchases with an order and a total (types compared exactly)."""
    return ledger.filter(F.col("transaction_type").isin(*types)
                         & F.col("order_id").isNotNull() & F.col("total").isNotNull())


def shipping_by_order(ledger: DataFrame, channel: str = DEFAULT_CHANNEL, country: str = DEFAULT_COUNTRY,
                      currency: str = DEFAULT_CURRENCY, by: Sequence[str] = ()) -> DataFrame:
    """Label spend per order as a positive expense (a net credit stays negative).

    Columns of ``by`` belong to the order's key and keep their own values.
    """
    constants = {"channel": F.lit(channel), "country": F.lit(country), "currency": F.lit(currency)}
    labels = label_rows(ledger).withColumn("total_eur", repair_lost_decimals("total"))
    return (labels.groupBy(*by, "order_id").agg(
        F.min(F.to_date("date_time")).alias("transaction_date"),
        F.sum(-F.col("total_eur")).cast(RATE).alias("shipping_cost_eur"),
        F.sort_array(F.collect_set("transaction_type")).alias("transaction_types"),
        F.sort_array(F.collect_set("related_id")).alias("related_ids"),
    ).withColumns({name: value for name, value in constants.items() if name not in by}))


# ------------------------------------------------------ SQL statements for the tests
# DuckDB SQL stating the clean tables over the raw tables of the ingest SQL
# (``sales_raw``, ``ads_raw``, ``shipping_raw``) and the two master sheets,
# used by the tests as an independent statement of the results. Conflicting
# master rows are not checked here (the tests use consistent sheets).

def _sql_trim(c: str) -> str:
    return f"NULLIF(regexp_replace({c}, '{SQL_EDGE_SPACE}', '', 'g'), '')"


def _sql_decimal_comma(c: str, dtype: str) -> str:
    return f"TRY_CAST(replace({c}, ',', '.') AS {dtype})"


FX_MONTHLY_CTE = f"""
fx_cells AS (
  SELECT DISTINCT {_sql_trim("month")} AS month, {_sql_trim("eur_pln_avg")} AS eur_pln_avg,
         {_sql_trim("source")} AS source, {_sql_trim("notes")} AS notes
  FROM fx_sheet),
fx_monthly AS (
  SELECT CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) AS month_start_date,
         {_sql_decimal_comma("eur_pln_avg", "DECIMAL(38,9)")} AS eur_pln_avg, source, notes
  FROM fx_cells WHERE month IS NOT NULL)"""

FX_MONTHLY_SQL = f"WITH {FX_MONTHLY_CTE}\nSELECT * FROM fx_monthly"

FX_DAILY_SQL = f"""WITH {FX_MONTHLY_CTE}
SELECT CAST(d AS DATE) AS date, eur_pln_avg AS eur_pln
FROM fx_monthly,
     generate_series(month_start_date, last_day(month_start_date), INTERVAL 1 DAY) AS days(d)
WHERE eur_pln_avg IS NOT NULL"""

PRODUCTS_CLEAN_CTE = f"""
products_cells AS (
  SELECT DISTINCT {_sql_trim("sku_internal")} AS sku_internal, {_sql_trim("product_name")} AS product_name,
         {_sql_trim("ean")} AS ean, {_sql_trim("cogs_pln")} AS cogs_pln
  FROM product_sheet),
products_clean AS (
  SELECT sku_internal, product_name, ean, {_sql_decimal_comma("cogs_pln", "DECIMAL(18,4)")} AS cogs_pln
  FROM products_cells WHERE sku_internal IS NOT NULL)"""

PRODUCTS_CLEAN_SQL = f"WITH {PRODUCTS_CLEAN_CTE}\nSELECT * FROM products_clean"


def _sql_digits(c: str, out: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END AS {out}"


ADS_CLEAN_CTE = f"""
ads_clean AS (
  SELECT CASE WHEN regexp_full_match(data, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(data AS DATE) END AS data,
         {_sql_decimal_comma("wydatek_eur", "DECIMAL(18,4)")} AS wydatek_eur,
         {_sql_decimal_comma("sprzedaz_bazowa_eur", "DECIMAL(18,4)")} AS base_sales_eur,
         {_sql_decimal_comma("roas", "DECIMAL(18,4)")} AS roas,
         {_sql_decimal_comma("acos", "DECIMAL(18,4)")} AS acos,
         {_sql_digits("zamowienia", "orders")}, {_sql_digits("produkty", "products")},
         {_sql_digits("wyswietlenia", "impressions")}, {_sql_digits("klikniecia", "clicks")}
  FROM ads_raw
  WHERE regexp_full_match(data, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(data AS DATE) IS NOT NULL)"""

SHIPPING_BY_ORDER_CTE = f"""
label_rows AS (
  SELECT *, CASE WHEN abs(total) >= {LOST_DECIMAL_LOW} AND abs(total) < {LOST_DECIMAL_HIGH}
                 THEN CAST(total AS DECIMAL(38,9)) / 100 ELSE CAST(total AS DECIMAL(38,9)) END AS total_eur
  FROM shipping_raw
  WHERE transaction_type IN ({", ".join(f"'{t}'" for t in LABEL_TRANSACTION_TYPES)})
    AND order_id IS NOT NULL AND total IS NOT NULL),
shipping_by_order AS (
  SELECT order_id, min(CAST(date_time AS DATE)) AS transaction_date,
         CAST(sum(-total_eur) AS DECIMAL(38,9)) AS shipping_cost_eur,
         list_sort(list_distinct(list(transaction_type))) AS transaction_types,
         list_sort(list_distinct(list(related_id))) AS related_ids,
         '{DEFAULT_CHANNEL}' AS channel, '{DEFAULT_COUNTRY}' AS country, '{DEFAULT_CURRENCY}' AS currency
  FROM label_rows GROUP BY order_id)"""
