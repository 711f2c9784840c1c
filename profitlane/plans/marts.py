"""Profitability marts: typed order lines, line profit, shipping, daily P&L.

Internally money stays decimal (exact sums whatever the row order, join
order or partitioning); published columns are doubles. Every fact table is
partially aggregated before its exchange, and the day- or month-sized sides
(rates, daily costs) are broadcast because their size is bounded by the
calendar rather than by the data volume.

``by`` names columns that every row carries and every key includes, such as the
sales channel: the results are those of each channel on its own, in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlane.functions.cells import integer_or_null, is_signed_integer_text
from profitlane.functions.parsing import POLISH_MONTH_TOKENS, parse_money, parse_polish_date, safe_ratio, z
from profitlane.operators.allocation import allocate_pro_rata
from profitlane.operators.calendar import attach_monthly_rate

# Fixed EUR to PLN rate used for sales revenue (ads and shipping use the
# month's average rate instead).
DEFAULT_REVENUE_RATE = Decimal("4.30")

AMOUNT = "decimal(30,6)"


def as_doubles(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in cols})


# ------------------------------------------------------------- order lines

def typed_sales_lines(sales_raw: DataFrame, strict: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Order lines typed from the raw table, money as decimals.

    Cancelled and returned lines are kept (status is never filtered). An unreadable
    price or date fails the job if ``strict``, whichever columns a reader uses.
    """
    texts = {"item_price_eur": "item_price_eur_raw", "customer_shipping_eur": "customer_shipping_eur_raw",
             "order_date": "purchase_datetime_raw"}
    parsed = sales_raw.select(
        *by,
        "order_id",
        F.col("sku_raw").alias("sku"),
        F.col("product_name_raw").alias("product_name"),
        F.col("order_status_raw").alias("order_status"),
        integer_or_null("quantity_raw", is_signed_integer_text).alias("quantity"),
        parse_money("item_price_eur_raw", strict=False).alias("item_price_eur"),
        parse_money("customer_shipping_eur_raw", strict=False).alias("customer_shipping_eur"),
        parse_polish_date("purchase_datetime_raw", strict=False).alias("order_date"),
        *texts.values(),
    )
    if strict:
        # A filter stays in every plan, while a check inside an unused column is pruned away.
        unread = F.coalesce(*[F.when(F.col(typed).isNull(), F.col(text)) for typed, text in texts.items()])
        parsed = parsed.filter(F.when(unread.isNotNull(), F.raise_error(F.concat(F.lit("unreadable amount or date: "), unread)))
                               .otherwise(F.lit(True)))
    priced = parsed.drop(*texts.values()).withColumn("price", (z("item_price_eur") + z("customer_shipping_eur")).cast("decimal(21,6)"))
    return priced.withColumn("total_value", (F.col("price") * z("quantity")).cast(AMOUNT))


SALES_LINES_COLUMNS = ["order_id", "sku", "product_name", "order_status", "quantity", "price",
                       "total_value", "order_date"]


def sales_lines(lines: DataFrame) -> DataFrame:
    """Published typed order lines (EUR amounts as doubles)."""
    return as_doubles(lines.select(*SALES_LINES_COLUMNS), ["price", "total_value"])


def typed_line_profit(lines: DataFrame, products: DataFrame,
                      rate: Decimal = DEFAULT_REVENUE_RATE, by: Sequence[str] = ()) -> DataFrame:
    """Revenue, cost of goods, profit and margin per order line (decimals).

    The product join is left and exact (case-sensitive): an unknown SKU costs
    0 and a NULL quantity gives a NULL cost. The join strategy is left to
    adaptive execution, which broadcasts the product master when its runtime
    size is small and otherwise splits skewed SKU partitions.
    """
    costs = products.select(F.col("sku_internal").alias("sku"), "cogs_pln")
    joined = lines.join(costs, "sku", "left")
    amounts = joined.select(
        *by, "order_date", "order_id", "sku", "product_name", "quantity", "cogs_pln",
        F.col("total_value").alias("revenue_eur"),
        (F.col("total_value") * F.lit(rate)).cast(AMOUNT).alias("revenue_pln"),
        (z("cogs_pln") * F.col("quantity")).cast(AMOUNT).alias("total_cost_pln"),
    )
    profit = amounts.withColumn("profit_pln", (F.col("revenue_pln") - F.col("total_cost_pln")).cast(AMOUNT))
    return profit.withColumn("margin_percent", safe_ratio("profit_pln", "revenue_pln"))


LINE_PROFIT_COLUMNS = ["order_date", "order_id", "sku", "product_name", "quantity", "revenue_eur",
                       "revenue_pln", "total_cost_pln", "profit_pln", "margin_percent"]


def line_profit(profit_lines: DataFrame) -> DataFrame:
    """Published line profit in PLN."""
    return as_doubles(profit_lines.select(*LINE_PROFIT_COLUMNS), ["revenue_eur", "revenue_pln", "total_cost_pln", "profit_pln"])


# ---------------------------------------------------------------- shipping

def typed_shipping_daily(ledger: DataFrame, fx_month: DataFrame, currency: str = "EUR", by: Sequence[str] = ()) -> DataFrame:
    """Net daily shipping settlement of one ledger currency, EUR and PLN.

    ``|sum(shipping - shipping_tax)| / 100`` per UTC date; the absolute value
    follows the sum, so a net credit counts as a cost, and a row with a NULL
    amount adds nothing.
    """
    daily = (ledger.filter(F.col("currency") == currency)
             .groupBy(*by, F.to_date("date_time").alias("date"))
             .agg(F.sum(F.col("shipping") - F.col("shipping_tax")).alias("_net")))
    eur = (F.abs(F.col("_net")).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(22,2)")
    out = attach_monthly_rate(daily.withColumn("shipping_cost_eur", eur), fx_month, "date")
    return out.select(*by, "date", "shipping_cost_eur",
                      (F.col("shipping_cost_eur") * F.col("_rate")).cast(AMOUNT).alias("shipping_cost_pln"))


def shipping_daily(ledger: DataFrame, fx_month: DataFrame) -> DataFrame:
    return as_doubles(typed_shipping_daily(ledger, fx_month), ["shipping_cost_eur", "shipping_cost_pln"])


def labels_daily(by_order: DataFrame, fx_month: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label-paying orders per day and their label spend in PLN at the month's rate."""
    daily = (by_order.filter(F.col("transaction_date").isNotNull())
             .groupBy(*by, F.col("transaction_date").alias("date"))
             .agg(F.count(F.lit(1)).alias("shipments"), F.sum("shipping_cost_eur").alias("_eur")))
    out = attach_monthly_rate(daily, fx_month, "date")
    return out.select(*by, "date", "shipments",
                      (F.col("_eur").cast("decimal(28,9)") * F.col("_rate")).cast("double").alias("label_cost_pln"))


# ------------------------------------------------------------ daily P&L

def sales_by_day(profit_lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue, cost, profit, distinct orders and units per order date."""
    return profit_lines.groupBy(*by, F.col("order_date").alias("date")).agg(
        F.sum("revenue_pln").alias("revenue_pln"),
        F.sum("total_cost_pln").alias("cogs_pln"),
        F.sum("profit_pln").alias("_profit"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("products_sold"),
        F.sum("revenue_eur").alias("revenue_eur"),
    )


DAILY_FINANCE_COLUMNS = ["date", "revenue_pln", "cogs_pln", "ads_cost_eur", "ads_cost_pln",
                         "shipping_cost_pln", "shipments", "shipping_labels_cost_pln", "orders",
                         "products_sold", "profit_pln_final", "margin_final"]


def daily_finance(profit_lines: DataFrame, ads: DataFrame, fx_month: DataFrame,
                  ship_daily: DataFrame, labels: DataFrame, with_revenue_eur: bool = False,
                  by: Sequence[str] = ()) -> DataFrame:
    """Daily profit and loss, one row per sales day.

    Costs on days without sales are dropped. Ad spend converts at the
    month's rate (NULL without a rate, even at zero spend); the net shipping
    settlement is subtracted, label purchases are only reported. Each daily
    cost side is collapsed to one row per day before its join. With
    ``with_revenue_eur`` the day's EUR revenue is kept as an extra column.
    """
    day = [*by, "date"]
    sales = sales_by_day(profit_lines, by)
    ads_day = ads.groupBy(*by, F.col("data").alias("date")).agg(F.sum("wydatek_eur").alias("_ads"))
    ship_day = ship_daily.groupBy(*day).agg(F.max("shipping_cost_pln").alias("_ship"))
    label_day = labels.groupBy(*day).agg(F.max("shipments").alias("_shipments"),
                                         F.max("label_cost_pln").alias("_labels"))
    # Only a day's row is sure to be small; with more keys Spark picks the join by size.
    small = (lambda side: side) if by else F.broadcast
    joined = sales.join(small(ads_day), day, "left").join(small(ship_day), day, "left").join(small(label_day), day, "left")
    joined = attach_monthly_rate(joined, fx_month, "date")
    costs = joined.select(
        *day, "revenue_pln", "cogs_pln", "_profit", "orders", "products_sold", "revenue_eur",
        z("_ads").cast("decimal(28,4)").alias("ads_cost_eur"),
        (z("_ads").cast("decimal(28,4)") * F.col("_rate")).cast(AMOUNT).alias("ads_cost_pln"),
        z("_ship").cast(AMOUNT).alias("shipping_cost_pln"),
        z("_shipments").cast("bigint").alias("shipments"),
        z("_labels").cast("double").alias("shipping_labels_cost_pln"),
    )
    final = costs.withColumn("profit_pln_final",
                             F.col("_profit") - F.col("ads_cost_pln") - F.col("shipping_cost_pln"))
    out = final.withColumn("margin_final", safe_ratio("profit_pln_final", "revenue_pln"))
    return as_doubles(out.withColumn("products_sold", F.col("products_sold").cast("bigint")),
                      ["revenue_pln", "cogs_pln", "ads_cost_eur", "ads_cost_pln", "shipping_cost_pln",
                       "profit_pln_final"]).select(*by, *DAILY_FINANCE_COLUMNS,
                                                   *(["revenue_eur"] if with_revenue_eur else []))


DAILY_SALES_COLUMNS = ["date", "revenue_pln", "cogs_pln", "orders", "products_sold"]


def daily_sales(profit_lines: DataFrame) -> DataFrame:
    """Revenue, cost, distinct orders and units per order date (doubles published)."""
    return profit_lines.groupBy(F.col("order_date").alias("date")).agg(
        F.sum("revenue_pln").cast("double").alias("revenue_pln"),
        F.sum("total_cost_pln").cast("double").alias("cogs_pln"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("products_sold"),
    )


# ---------------------------------------------------------- product profit

PRODUCT_PROFIT_COLUMNS = ["date", "sku", "product_name", "products_sold", "revenue_pln", "cogs_pln",
                          "shipping_cost_allocated_pln", "profit_pln_final", "margin_final"]


def product_profit(profit_lines: DataFrame, ship_daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Product-day profit after cost of goods and the day's shipping by revenue share.

    Ad spend is not subtracted here. Lines are aggregated to product-days
    first; the allocation then works on that small table.
    """
    grouped = profit_lines.groupBy(*by, F.col("order_date").alias("date"), "sku", "product_name").agg(
        F.sum("quantity").alias("products_sold"),
        F.sum("revenue_pln").alias("revenue_pln"),
        F.sum("total_cost_pln").alias("cogs_pln"),
    )
    alloc = allocate_pro_rata(grouped, ship_daily.select(*by, "date", "shipping_cost_pln"), [*by, "date"],
                              "revenue_pln", "shipping_cost_pln", "shipping_cost_allocated_pln")
    rev = F.col("revenue_pln").cast("double")
    profit = rev - F.col("cogs_pln").cast("double") - F.col("shipping_cost_allocated_pln")
    return alloc.select(
        *by, "date", "sku", "product_name",
        F.col("products_sold").cast("bigint").alias("products_sold"),
        rev.alias("revenue_pln"),
        F.col("cogs_pln").cast("double").alias("cogs_pln"),
        "shipping_cost_allocated_pln",
        profit.alias("profit_pln_final"),
    ).withColumn("margin_final", safe_ratio("profit_pln_final", "revenue_pln"))


def product_profit_daily(pp: DataFrame) -> DataFrame:
    """Report form of product profit: allocation renamed, margin dropped."""
    return pp.select("date", "sku", "product_name", "products_sold", "revenue_pln", "cogs_pln",
                     F.col("shipping_cost_allocated_pln").alias("shipping_cost_pln"), "profit_pln_final")


# ------------------------------------------------------ SQL statements for the tests
# DuckDB SQL stating the marts over the clean-table SQL, used by the tests as
# an independent statement of the results.

# Polish month tokens of purchase timestamps, months 1 to 12, as a DuckDB list.
_SQL_MONTH_TOKENS = "[" + ", ".join(f"'{t}'" for t in POLISH_MONTH_TOKENS) + "]"


def _sql_money(c: str) -> str:
    return f"TRY_CAST(replace(replace(replace({c}, '€', ''), ' ', ''), ',', '.') AS DECIMAL(20,6))"


SALES_LINES_CTE = f"""
sales_parts AS (
  SELECT *, string_split(regexp_replace(trim(split_part(purchase_datetime_raw, ',', 1)), '\\s+', ' ', 'g'), ' ') AS _p
  FROM sales_raw),
lines_typed AS (
  SELECT order_id, sku_raw AS sku, product_name_raw AS product_name, order_status_raw AS order_status,
         CASE WHEN regexp_full_match(quantity_raw, '[+-]?[0-9]+') THEN TRY_CAST(quantity_raw AS BIGINT) END AS quantity,
         {_sql_money("item_price_eur_raw")} AS item_price_eur,
         {_sql_money("customer_shipping_eur_raw")} AS customer_shipping_eur,
         CASE WHEN len(_p) = 3 AND list_position({_SQL_MONTH_TOKENS}, _p[2]) IS NOT NULL
              THEN CAST(try_strptime(_p[1] || ' ' || list_position({_SQL_MONTH_TOKENS}, _p[2]) || ' ' || _p[3],
                                     '%d %m %Y') AS DATE) END AS order_date
  FROM sales_parts),
sales_lines AS (
  SELECT order_id, sku, product_name, order_status, quantity,
         coalesce(item_price_eur, 0) + coalesce(customer_shipping_eur, 0) AS price,
         (coalesce(item_price_eur, 0) + coalesce(customer_shipping_eur, 0)) * coalesce(quantity, 0) AS total_value,
         order_date
  FROM lines_typed)"""


def line_profit_cte(rate: Decimal = DEFAULT_REVENUE_RATE) -> str:
    return f"""
line_profit AS (
  SELECT order_date, order_id, sku, product_name, quantity, revenue_eur, revenue_pln, total_cost_pln,
         revenue_pln - total_cost_pln AS profit_pln,
         CASE WHEN revenue_pln <> 0 THEN CAST(revenue_pln - total_cost_pln AS DOUBLE) / CAST(revenue_pln AS DOUBLE) END
           AS margin_percent
  FROM (
    SELECT l.order_date, l.order_id, l.sku, l.product_name, l.quantity, l.total_value AS revenue_eur,
           l.total_value * {rate} AS revenue_pln, coalesce(p.cogs_pln, 0) * l.quantity AS total_cost_pln
    FROM sales_lines l LEFT JOIN products_clean p ON l.sku = p.sku_internal))"""


SHIPPING_DAILY_CTE = """
shipping_daily AS (
  SELECT s.date, s.shipping_cost_eur, s.shipping_cost_eur * f.eur_pln_avg AS shipping_cost_pln
  FROM (SELECT CAST(date_time AS DATE) AS date, abs(sum(shipping - shipping_tax)) / 100 AS shipping_cost_eur
        FROM shipping_raw WHERE currency = 'EUR' GROUP BY 1) s
  LEFT JOIN fx_monthly f ON date_trunc('month', s.date) = f.month_start_date),
labels_daily AS (
  SELECT o.date, o.shipments, o.eur * f.eur_pln_avg AS label_cost_pln
  FROM (SELECT transaction_date AS date, count(*) AS shipments, sum(shipping_cost_eur) AS eur
        FROM shipping_by_order WHERE transaction_date IS NOT NULL GROUP BY 1) o
  LEFT JOIN fx_monthly f ON date_trunc('month', o.date) = f.month_start_date)"""


def warehouse_ctes(rate: Decimal = DEFAULT_REVENUE_RATE) -> str:
    """Every raw, clean and mart CTE in dependency order."""
    from profitlane.plans.clean import ADS_CLEAN_CTE, FX_MONTHLY_CTE, PRODUCTS_CLEAN_CTE, SHIPPING_BY_ORDER_CTE
    from profitlane.plans.ingest import ADS_RAW_CTE, SALES_RAW_CTE, SHIPPING_RAW_CTE
    return ",".join([SALES_RAW_CTE, ADS_RAW_CTE, SHIPPING_RAW_CTE, FX_MONTHLY_CTE, PRODUCTS_CLEAN_CTE,
                     ADS_CLEAN_CTE, SHIPPING_BY_ORDER_CTE, SALES_LINES_CTE, line_profit_cte(rate),
                     SHIPPING_DAILY_CTE])


DAILY_FINANCE_SELECT = """
SELECT s.date, s.revenue_pln, s.cogs_pln, coalesce(a.ads, 0) AS ads_cost_eur,
       coalesce(a.ads, 0) * f.eur_pln_avg AS ads_cost_pln, coalesce(sd.ship, 0) AS shipping_cost_pln,
       coalesce(ld.shipments, 0) AS shipments, coalesce(ld.labels, 0) AS shipping_labels_cost_pln,
       s.orders, s.products_sold,
       s.profit - coalesce(a.ads, 0) * f.eur_pln_avg - coalesce(sd.ship, 0) AS profit_pln_final,
       CASE WHEN s.revenue_pln <> 0
            THEN CAST(s.profit - coalesce(a.ads, 0) * f.eur_pln_avg - coalesce(sd.ship, 0) AS DOUBLE)
                 / CAST(s.revenue_pln AS DOUBLE) END AS margin_final
FROM (SELECT order_date AS date, sum(revenue_pln) AS revenue_pln, sum(total_cost_pln) AS cogs_pln,
             sum(profit_pln) AS profit, count(DISTINCT order_id) AS orders, sum(quantity) AS products_sold
      FROM line_profit GROUP BY 1) s
LEFT JOIN (SELECT data AS date, sum(wydatek_eur) AS ads FROM ads_clean GROUP BY 1) a ON s.date = a.date
LEFT JOIN (SELECT date, max(shipping_cost_pln) AS ship FROM shipping_daily GROUP BY 1) sd ON s.date = sd.date
LEFT JOIN (SELECT date, max(shipments) AS shipments, max(label_cost_pln) AS labels
           FROM labels_daily GROUP BY 1) ld ON s.date = ld.date
LEFT JOIN fx_monthly f ON date_trunc('month', s.date) = f.month_start_date"""

PRODUCT_PROFIT_SELECT = """
SELECT g.date, g.sku, g.product_name, g.products_sold, g.revenue_pln, g.cogs_pln,
       g.alloc AS shipping_cost_allocated_pln,
       CAST(g.revenue_pln AS DOUBLE) - CAST(g.cogs_pln AS DOUBLE) - g.alloc AS profit_pln_final,
       CASE WHEN g.revenue_pln <> 0
            THEN (CAST(g.revenue_pln AS DOUBLE) - CAST(g.cogs_pln AS DOUBLE) - g.alloc) / CAST(g.revenue_pln AS DOUBLE)
       END AS margin_final
FROM (
  SELECT p.*, CASE WHEN coalesce(d.day_revenue, 0) = 0 THEN 0.0
                   ELSE coalesce(CAST(sd.ship AS DOUBLE), 0) * CAST(p.revenue_pln AS DOUBLE) / CAST(d.day_revenue AS DOUBLE)
              END AS alloc
  FROM (SELECT order_date AS date, sku, product_name, sum(quantity) AS products_sold,
               sum(revenue_pln) AS revenue_pln, sum(total_cost_pln) AS cogs_pln
        FROM line_profit GROUP BY ALL) p
  LEFT JOIN (SELECT order_date AS date, sum(revenue_pln) AS day_revenue FROM line_profit GROUP BY 1) d
    ON p.date IS NOT DISTINCT FROM d.date
  LEFT JOIN (SELECT date, sum(shipping_cost_pln) AS ship FROM shipping_daily GROUP BY 1) sd
    ON p.date IS NOT DISTINCT FROM sd.date) g"""


def _with_all(select: str) -> str:
    return f"WITH {warehouse_ctes()}\n{select}"


def _published(table: str, cols: list[str], doubles: list[str], bigints: tuple[str, ...] = ()) -> str:
    """SELECT of ``cols`` from ``table`` with the published types."""
    def typed(c: str) -> str:
        if c in doubles:
            return f"CAST({c} AS DOUBLE) AS {c}"
        if c in bigints:
            return f"CAST({c} AS BIGINT) AS {c}"
        return c
    return "SELECT " + ", ".join(typed(c) for c in cols) + f" FROM {table}"


SALES_LINES_SQL = _with_all(_published("sales_lines", SALES_LINES_COLUMNS, ["price", "total_value"]))
LINE_PROFIT_SQL = _with_all(_published("line_profit", LINE_PROFIT_COLUMNS,
                                       ["revenue_eur", "revenue_pln", "total_cost_pln", "profit_pln"]))
ADS_CLEAN_SQL = _with_all("SELECT * FROM ads_clean")
SHIPPING_BY_ORDER_SQL = _with_all("SELECT * FROM shipping_by_order")
SHIPPING_DAILY_SQL = _with_all(_published("shipping_daily", ["date", "shipping_cost_eur", "shipping_cost_pln"],
                                          ["shipping_cost_eur", "shipping_cost_pln"]))
LABELS_DAILY_SQL = _with_all(_published("labels_daily", ["date", "shipments", "label_cost_pln"], ["label_cost_pln"]))
DAILY_FINANCE_PUBLISHED = _published(
    f"({DAILY_FINANCE_SELECT}) daily", DAILY_FINANCE_COLUMNS,
    ["revenue_pln", "cogs_pln", "ads_cost_eur", "ads_cost_pln", "shipping_cost_pln", "shipping_labels_cost_pln",
     "profit_pln_final", "margin_final"],
    ("shipments", "orders", "products_sold"))
PRODUCT_PROFIT_PUBLISHED = _published(
    f"({PRODUCT_PROFIT_SELECT}) product_days", PRODUCT_PROFIT_COLUMNS,
    ["revenue_pln", "cogs_pln", "shipping_cost_allocated_pln", "profit_pln_final", "margin_final"],
    ("products_sold",))
DAILY_FINANCE_SQL = _with_all(DAILY_FINANCE_PUBLISHED)
PRODUCT_PROFIT_SQL = _with_all(PRODUCT_PROFIT_PUBLISHED)


def mart_ctes(rate: Decimal = DEFAULT_REVENUE_RATE) -> str:
    """:func:`warehouse_ctes` plus the published ``daily_finance`` and ``product_profit``."""
    return (f"{warehouse_ctes(rate)},\ndaily_finance AS ({DAILY_FINANCE_PUBLISHED}),"
            f"\nproduct_profit AS ({PRODUCT_PROFIT_PUBLISHED})")
