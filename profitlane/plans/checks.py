"""Data-quality checks. Any row a check returns is a problem to fix upstream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlane.functions.cells import clean_cells, is_signed_integer_text
from profitlane.operators.calendar import attach_monthly_rate, month_start
from profitlane.operators.ranking import order_by_impact
from profitlane.plans import marts
from profitlane.plans.clean import LABEL_TRANSACTION_TYPES, LOST_DECIMAL_HIGH, LOST_DECIMAL_LOW, label_rows
from profitlane.plans.ingest import ARRIVAL, ads_batch_rows, ledger_rows, type_ledger
from profitlane.functions.parsing import MONEY, parse_decimal_comma
from profitlane.sources.exports import LEDGER_BIGINT_COLUMNS, SALES_KEY


def qa_cogs_completeness(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sold SKUs with no usable unit cost: absent from the master, or cost NULL or 0.

    ``total_revenue_pln`` sums the lines' ``total_value``, which is in EUR.
    """
    costs = products.select(F.col("sku_internal").alias("sku"), "cogs_pln", F.lit(True).alias("_known"))
    j = lines.join(costs, "sku", "left")
    bad = j.filter(F.col("_known").isNull() | F.col("cogs_pln").isNull() | (F.col("cogs_pln") == 0))
    out = bad.groupBy("sku", "product_name", "cogs_pln").agg(
        F.count_distinct("order_id").alias("orders_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("total_value").cast("double").alias("total_revenue_pln"),
    ).select("sku", "product_name", "orders_count", "total_quantity", "total_revenue_pln", "cogs_pln")
    return order_by_impact(out, "total_revenue_pln", ["sku", "product_name"])


def qa_fx_coverage(ship_daily: DataFrame) -> DataFrame:
    """Shipping days with a EUR settlement but no PLN value (no rate for the month)."""
    return ship_daily.filter(F.col("shipping_cost_eur").isNotNull() & F.col("shipping_cost_pln").isNull()) \
        .select("date", "shipping_cost_eur", "shipping_cost_pln")


def qa_ads_profile(ads: DataFrame) -> DataFrame:
    """Control totals: row count, first and last day, spend rounded to cents."""
    return ads.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("data").alias("min_date"),
        F.max("data").alias("max_date"),
        F.round(F.sum("wydatek_eur"), 2).cast("decimal(38,2)").alias("spend_eur"),
    )


def qa_sales_fx_coverage(profit_lines: DataFrame, fx_month: DataFrame) -> DataFrame:
    """Months with sales but no usable rate, where daily profit cannot be computed."""
    monthly = (profit_lines.filter(F.col("order_date").isNotNull())
               .groupBy(month_start("order_date").alias("month"))
               .agg(F.count_distinct("order_date").alias("sales_days"),
                    F.sum("revenue_pln").cast("double").alias("revenue_pln")))
    rated = attach_monthly_rate(monthly, fx_month, "month")
    return rated.filter(F.col("_rate").isNull()).select("month", "sales_days", "revenue_pln")


def qa_master_duplicates(product_sheet: DataFrame, fx_sheet: DataFrame) -> DataFrame:
    """Keys entered more than once in the master sheets, and whether copies disagree."""
    def dupes(df: DataFrame, cols: list[str], key: str, source: str) -> DataFrame:
        c = clean_cells(df.select(*cols), cols).filter(F.col(key).isNotNull())
        return (c.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"),
                                  F.count_distinct(F.struct(*cols)).alias("versions"))
                .filter(F.col("occurrences") > 1)
                .select(F.lit(source).alias("source"), F.col(key).alias("key_value"), "occurrences",
                        "versions", (F.col("versions") > 1).alias("conflicting")))
    return dupes(product_sheet, ["sku_internal", "product_name", "ean", "cogs_pln"], "sku_internal", "products") \
        .unionByName(dupes(fx_sheet, ["month", "eur_pln_avg", "source", "notes"], "month", "fx"))


def qa_invalid_quantities(sales_raw: DataFrame) -> DataFrame:
    """Stored lines whose quantity text is not a whole number (zero revenue, NULL cost)."""
    q = F.col("quantity_raw")
    return sales_raw.filter(q.isNull() | ~is_signed_integer_text(q)).select(*SALES_KEY, "quantity_raw")


def qa_unparsed_ledger_values(shipping_export: DataFrame) -> DataFrame:
    """Ledger cells that hold text but lose their value when typed, once per fingerprint.

    Cells are checked before rows are merged, so the merge carries only the lost ones, of which most rows have none.
    """
    checked = ["date_time", *LEDGER_BIGINT_COLUMNS]
    text = ledger_rows(shipping_export).filter(~F.col("_blank"))
    typed = type_ledger(text.withColumns({"text_" + c: F.col(c) for c in checked}))
    lost = [F.when(F.col(c).isNull() & F.col("text_" + c).isNotNull(),
                   F.struct(F.lit(c).alias("column_name"), F.col("text_" + c).alias("raw_value"))) for c in checked]
    rows = typed.select("row_hash", *ARRIVAL, "row_no", F.array_compact(F.array(*lost)).alias("_lost"))
    first = rows.groupBy("row_hash").agg(F.min_by("_lost", F.struct(*ARRIVAL, "row_no")).alias("_lost"))
    return first.select("row_hash", F.explode("_lost").alias("_cell")).select("row_hash", "_cell.*")


def qa_label_amount_bands(ledger: DataFrame) -> DataFrame:
    """Per day, label totals the lost-decimal repair divides, leaves small, or leaves large."""
    a = F.abs(F.col("total"))
    return label_rows(ledger, LABEL_TRANSACTION_TYPES).groupBy(F.to_date("date_time").alias("date")).agg(
        F.count(F.when(a < LOST_DECIMAL_LOW, 1)).alias("small_rows"),
        F.count(F.when((a >= LOST_DECIMAL_LOW) & (a < LOST_DECIMAL_HIGH), 1)).alias("repaired_rows"),
        F.count(F.when(a >= LOST_DECIMAL_HIGH, 1)).alias("large_rows"),
    )


def qa_orders_without_labels(lines: DataFrame, by_order: DataFrame) -> DataFrame:
    """Sold orders without a label purchase, and label purchases without a sale.

    Both sides are reduced to one row per order first, then full-outer
    joined on the order id.
    """
    sold = (lines.filter(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.min("order_date").alias("_sale_date"),
                 F.max((~F.col("order_status").eqNullSafe(F.lit("Canceled"))).cast("int")).alias("_live")))
    labelled = by_order.filter(F.col("order_id").isNotNull()).select(
        "order_id", F.col("transaction_date").alias("_label_date"), F.lit(True).alias("_labelled"))
    j = sold.join(labelled, "order_id", "full")
    side = (F.when(F.col("_labelled").isNull() & (F.col("_live") == 1), F.lit("no_label"))
            .when(F.col("_sale_date").isNull() & F.col("_live").isNull(), F.lit("no_sale")))
    out = j.withColumn("side", side).filter(F.col("side").isNotNull())
    return out.select("order_id", "side",
                      F.when(F.col("side") == "no_label", F.col("_sale_date"))
                      .otherwise(F.col("_label_date")).alias("order_date"))


def qa_ledger_edits(ledger: DataFrame) -> DataFrame:
    """Ledger entries re-exported with changed values (kept side by side by the merge)."""
    entry = ["transaction_type", "related_id", "order_id", "order_item_id"]
    return (ledger.filter(F.col("related_id").isNotNull()).groupBy(*entry).agg(
        F.count_distinct("row_hash").alias("versions"),
        F.min("total").alias("min_total"), F.max("total").alias("max_total"),
        F.min("ingested_at").alias("first_ingested"), F.max("ingested_at").alias("last_ingested"),
    ).filter(F.col("versions") > 1))


def qa_sku_case_mismatch(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sold SKUs missing from the master only because of letter case."""
    sold = lines.filter(F.col("sku").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("lines"))
    exact = products.select(F.col("sku_internal").alias("sku"))
    unmatched = sold.join(exact, "sku", "left_anti")
    folded = products.groupBy(F.lower("sku_internal").alias("_low")).agg(
        F.min("sku_internal").alias("matched_sku_internal"))
    return (unmatched.withColumn("_low", F.lower("sku")).join(folded, "_low")
            .select("sku", "matched_sku_internal", "lines"))


def qa_sku_name_variants(lines: DataFrame) -> DataFrame:
    """SKUs sold under more than one listing title."""
    per_name = lines.filter(F.col("sku").isNotNull()).groupBy("sku", "product_name").agg(
        F.count(F.lit(1)).alias("_n"))
    named = F.col("product_name").isNotNull()
    out = per_name.groupBy("sku").agg(
        F.count(F.when(named, 1)).alias("names"),
        F.sum("_n").alias("lines"),
        F.min_by("product_name", F.when(named, F.struct(-F.col("_n"), F.col("product_name")))).alias("top_name"),
    )
    return out.filter(F.col("names") >= 2).select("sku", "names", F.col("lines").cast("bigint"), "top_name")


def qa_ads_restatements(ads_export: DataFrame) -> DataFrame:
    """Ad days whose spend changed after their first export (first values win on merge)."""
    rows = ads_batch_rows(ads_export)
    order = F.struct(*ARRIVAL, "row_no")
    per_day = rows.groupBy("data").agg(
        F.min_by("wydatek_eur", order).alias("_first"),
        F.max_by("wydatek_eur", order).alias("_last"),
        F.count_distinct("export_id").alias("exports_seen"),
    )
    out = per_day.select("data",
                         parse_decimal_comma("_first", MONEY).alias("stored_spend"),
                         parse_decimal_comma("_last", MONEY).alias("latest_spend"),
                         "exports_seen")
    out = out.filter(~F.col("stored_spend").eqNullSafe(F.col("latest_spend")))
    return out.withColumn("difference_eur", (F.col("latest_spend") - F.col("stored_spend")).cast(MONEY))


# ------------------------------------------------------ SQL statements for the tests
# DuckDB SQL stating some checks over the warehouse SQL of the marts module,
# used by the tests as an independent statement of the results.

QA_COGS_COMPLETENESS_SQL = f"""WITH {marts.mart_ctes()}
SELECT l.sku, l.product_name, count(DISTINCT l.order_id) AS orders_count, sum(l.quantity) AS total_quantity,
       CAST(sum(l.total_value) AS DOUBLE) AS total_revenue_pln, p.cogs_pln
FROM sales_lines l LEFT JOIN products_clean p ON l.sku = p.sku_internal
WHERE p.sku_internal IS NULL OR p.cogs_pln IS NULL OR p.cogs_pln = 0
GROUP BY l.sku, l.product_name, p.cogs_pln"""

QA_FX_COVERAGE_SQL = f"""WITH {marts.mart_ctes()}
SELECT date, CAST(shipping_cost_eur AS DOUBLE) AS shipping_cost_eur, CAST(shipping_cost_pln AS DOUBLE) AS shipping_cost_pln
FROM shipping_daily WHERE shipping_cost_eur IS NOT NULL AND shipping_cost_pln IS NULL"""

QA_ADS_PROFILE_SQL = f"""WITH {marts.mart_ctes()}
SELECT count(*) AS row_count, min(data) AS min_date, max(data) AS max_date,
       CAST(round(sum(wydatek_eur), 2) AS DECIMAL(38,2)) AS spend_eur
FROM ads_clean"""

QA_INVALID_QUANTITIES_SQL = f"""WITH {marts.mart_ctes()}
SELECT order_id, sku_raw, purchase_datetime_raw, quantity_raw
FROM sales_raw WHERE quantity_raw IS NULL OR NOT regexp_full_match(quantity_raw, '[+-]?[0-9]+')"""
