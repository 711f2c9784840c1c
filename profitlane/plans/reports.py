"""Management and analysis reports built on the marts."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitlane.functions.cells import integer_or_null, is_signed_integer_text
from profitlane.functions.parsing import parse_money, parse_polish_date, safe_ratio, z
from profitlane.operators.calendar import attach_monthly_rate, month_start
from profitlane.operators.ranking import running_totals, top_k, top_k_per_group
from profitlane.operators.versions import attach_as_of
from profitlane.plans.clean import LOST_DECIMAL_HIGH, LOST_DECIMAL_LOW, RATE, repair_lost_decimals
from profitlane.plans import ingest, marts
from profitlane.plans.marts import AMOUNT
from profitlane.sources.exports import SALES_KEY

RETURN_LABEL_TYPE = "Shipping label for return purchase"
ORDER_PAYMENT_TYPE = "Order Payment"
REFUND_TYPE = "Refund"

# ABC classes by cumulative revenue share reached before the SKU.
ABC_A_LIMIT = 0.80
ABC_B_LIMIT = 0.95


def _cents_to_eur(c: str) -> Column:
    return (F.col(c).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(22,2)")


def order_profit(profit_lines: DataFrame, by_order: DataFrame, fx_month: DataFrame) -> DataFrame:
    """Profit per order after cost of goods and the order's own label spend in PLN."""
    orders = profit_lines.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.sum("revenue_pln").alias("revenue_pln"),
        F.sum("total_cost_pln").alias("cogs_pln"),
        F.sum("profit_pln").alias("profit_pln"),
    )
    labels = attach_monthly_rate(by_order.select("order_id", "transaction_date", "shipping_cost_eur"),
                                 fx_month, "transaction_date")
    labels = labels.select("order_id", F.lit(True).alias("_has"),
                           (F.col("shipping_cost_eur") * F.col("_rate")).cast(AMOUNT).alias("_label"))
    j = orders.join(labels, "order_id", "left")
    label = F.when(F.col("_has").isNull(), F.lit(0).cast(AMOUNT)).otherwise(F.col("_label"))
    j = j.withColumn("label_cost_pln", label)
    return j.select(
        "order_id", "order_date",
        F.col("revenue_pln").cast("double").alias("revenue_pln"),
        F.col("cogs_pln").cast("double").alias("cogs_pln"),
        F.col("profit_pln").cast("double").alias("profit_pln"),
        F.col("label_cost_pln").cast("double").alias("label_cost_pln"),
        (F.col("profit_pln") - F.col("label_cost_pln")).cast("double").alias("profit_after_labels_pln"),
    )


def shipping_paid_vs_labels(lines: DataFrame, by_order: DataFrame) -> DataFrame:
    """Per month, shipping buyers paid against label spend, in EUR."""
    paid = (lines.filter(F.col("order_date").isNotNull())
            .groupBy(month_start("order_date").alias("month"))
            .agg(F.sum(z("customer_shipping_eur") * z("quantity")).alias("_paid")))
    spent = (by_order.filter(F.col("transaction_date").isNotNull())
             .groupBy(month_start("transaction_date").alias("month"))
             .agg(F.sum("shipping_cost_eur").alias("_spent")))
    j = paid.join(spent, "month", "full")
    return j.select("month",
                    z("_paid").cast("double").alias("customer_shipping_eur"),
                    z("_spent").cast("double").alias("label_cost_eur"),
                    (z("_paid") - z("_spent")).cast("double").alias("gap_eur"))


def status_revenue_daily(lines: DataFrame) -> DataFrame:
    """Lines, orders, units and revenue per day and order status."""
    return lines.groupBy("order_date", "order_status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum("total_value").cast("double").alias("revenue_eur"),
    )


def cancellation_rate_by_sku(lines: DataFrame) -> DataFrame:
    """Share of each SKU's order lines that end cancelled or returned."""
    out = lines.groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("order_status") == "Canceled", 1)).alias("canceled_lines"),
        F.count(F.when(F.col("order_status") == "Returned", 1)).alias("returned_lines"),
    )
    return out.withColumns({"cancel_rate": safe_ratio("canceled_lines", "lines"),
                            "return_rate": safe_ratio("returned_lines", "lines")})


def return_label_cost_by_month(ledger: DataFrame) -> DataFrame:
    """Monthly count and cost of return labels paid by the seller."""
    rows = ledger.filter((F.col("transaction_type") == RETURN_LABEL_TYPE)
                         & F.col("order_id").isNotNull() & F.col("total").isNotNull())
    rows = rows.withColumn("_eur", repair_lost_decimals("total", LOST_DECIMAL_LOW, LOST_DECIMAL_HIGH))
    return rows.groupBy(month_start(F.to_date("date_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("return_labels"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(-F.col("_eur")).cast(RATE).alias("cost_eur"),
    )


def ads_efficiency_daily(finance_with_eur: DataFrame) -> DataFrame:
    """Daily ad spend against realised revenue (spend share and realised ROAS).

    Takes the daily P&L frame that still carries the day's ``revenue_eur``
    (see :func:`profitlane.plans.marts.daily_finance`), so no second pass
    over the order lines is needed.
    """
    return finance_with_eur.select(
        "date", "ads_cost_eur", F.col("revenue_eur").cast("double").alias("revenue_eur"),
        safe_ratio("ads_cost_eur", "revenue_eur").alias("ad_share"),
        safe_ratio("revenue_eur", "ads_cost_eur").alias("realized_roas"),
    )


def ads_reported_vs_actual(ads: DataFrame, profit_lines: DataFrame) -> DataFrame:
    """The ad platform's reported sales and orders per day against recorded sales."""
    actual = profit_lines.groupBy(F.col("order_date").alias("data")).agg(
        F.sum("revenue_eur").alias("_rev"), F.count_distinct("order_id").alias("_orders"))
    j = ads.join(actual, "data", "left")
    rev = z("_rev")
    return j.select(
        F.col("data").alias("date"),
        F.col("base_sales_eur").cast("double").alias("reported_base_sales_eur"),
        F.col("orders").alias("reported_orders"),
        F.col("roas").cast("double").alias("reported_roas"),
        rev.cast("double").alias("actual_revenue_eur"),
        z("_orders").cast("bigint").alias("actual_orders"),
        (rev - F.col("base_sales_eur")).cast("double").alias("revenue_gap_eur"),
    )


def product_lifetime_profit(pp: DataFrame) -> DataFrame:
    """Whole-period totals per SKU over all dates and product names."""
    out = pp.groupBy("sku").agg(
        F.sum("products_sold").alias("products_sold"),
        F.sum("revenue_pln").alias("revenue_pln"),
        F.sum("cogs_pln").alias("cogs_pln"),
        F.sum("shipping_cost_allocated_pln").alias("shipping_cost_allocated_pln"),
        F.sum("profit_pln_final").alias("profit_pln_final"),
        F.count_distinct("date").alias("days_sold"),
    )
    return out.withColumn("margin_final", safe_ratio("profit_pln_final", "revenue_pln"))


def loss_making_products(lifetime: DataFrame) -> DataFrame:
    """SKUs whose whole-period profit is negative, worst first."""
    return (lifetime.filter(F.col("profit_pln_final") < 0)
            .select("sku", "products_sold", "revenue_pln", "profit_pln_final", "margin_final")
            .orderBy(F.asc("profit_pln_final"), F.asc("sku")))


def abc_product_classes(profit_lines: DataFrame) -> DataFrame:
    """SKUs ranked by revenue and classed A, B or C by cumulative revenue share."""
    per_sku = profit_lines.filter(F.col("sku").isNotNull()).groupBy("sku").agg(F.sum("revenue_pln").alias("_rev"))
    ranked = running_totals(per_sku, [F.desc("_rev"), F.asc("sku")], "_rev")
    total = F.broadcast(ranked.agg(F.sum("_rev").alias("_total")).withColumn("_one", F.lit(1)))
    out = ranked.withColumn("_one", F.lit(1)).join(total, "_one").select(
        "sku", F.col("rank").cast("bigint").alias("rank"), F.col("_rev").cast("double").alias("revenue_pln"),
        safe_ratio("_rev", "_total").alias("share"), safe_ratio("running", "_total").alias("cumulative_share"))
    before = F.col("cumulative_share") - F.col("share")
    return out.withColumn("class", F.when(before < ABC_A_LIMIT, "A").when(before < ABC_B_LIMIT, "B")
                          .otherwise("C"))


def products_bought_together(sales_raw: DataFrame) -> DataFrame:
    """Pairs of SKUs with common orders, and how much more often than by chance they meet.

    An order's lines of one SKU count once. All pairs stay, however rare. Orders meet by a join on
    their id, which Spark splits where one order is very large, and pairs are counted before they
    are shuffled, so a bestselling SKU costs a row per partner and task.
    """
    held = sales_raw.select("order_id", F.col("sku_raw").alias("sku")).where("order_id is not null").distinct()
    with_sku = held.where("sku is not null")
    one, two = with_sku.withColumnRenamed("sku", "sku_a"), with_sku.withColumnRenamed("sku", "sku_b")
    pairs = one.join(two, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders_together"))
    per_sku = with_sku.groupBy("sku").agg(F.count("*").alias("orders"))
    of = lambda side: per_sku.select(F.col("sku").alias(f"sku_{side}"), F.col("orders").alias(f"orders_{side}"))
    total = F.broadcast(held.agg(F.count_distinct("order_id").alias("n")).withColumn("_one", F.lit(1)))
    found = pairs.join(of("a"), "sku_a").join(of("b"), "sku_b").withColumn("_one", F.lit(1)).join(total, "_one")
    lift = F.col("orders_together") * F.col("n").cast("double") / (F.col("orders_a") * F.col("orders_b").cast("double"))
    return found.select("sku_a", "sku_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def cost_restatement_monthly(profit_lines: DataFrame, cost_history: DataFrame) -> DataFrame:
    """Per month, the cost of goods at today's unit costs and at those valid on the sale date.

    ``cost_history`` holds versions (sku_internal, valid_from, valid_to, cogs_pln). A line without
    a date keeps today's cost, an unknown cost counts as 0, and each line counts once.
    """
    lines = attach_as_of(profit_lines, cost_history, "sku", "order_date", "sku_internal", "cogs_pln", "_cost")
    at_sale = F.when(F.col("order_date").isNull(), F.col("total_cost_pln")).otherwise((z("_cost") * F.col("quantity")).cast(AMOUNT))
    exact = lambda c: F.sum(c).cast("decimal(38,4)")
    sums = lines.withColumn("_then", at_sale).groupBy(month_start("order_date").alias("month")).agg(
        F.sum("revenue_pln").cast("double").alias("revenue_pln"), exact("total_cost_pln").alias("cogs_current_pln"), exact("_then").alias("cogs_at_sale_pln"))
    return sums.withColumn("profit_at_sale_cost_pln", F.col("revenue_pln") - F.col("cogs_at_sale_pln").cast("double")).withColumn(
        "restated_pln", (F.col("cogs_current_pln") - F.col("cogs_at_sale_pln")).cast("decimal(38,4)"))


def month_close_changes(sales_exports: DataFrame, close_day: int = 4) -> DataFrame:
    """Why a month's revenue changed after it was closed: late lines, and corrected ones.

    A month closes at midnight (UTC) on day ``close_day`` of the next one. Both states of a line, at
    the closing of its own month and now, come out of one pass over its exports. Lines without a
    purchase date have no closing and are left out.
    """
    worth = ((z(parse_money("item_price_eur_raw")) + z(parse_money("customer_shipping_eur_raw"))).cast("decimal(21,6)")
             * z(integer_or_null("quantity_raw", is_signed_integer_text))).cast(AMOUNT)
    rows = ingest.sales_batch_rows(sales_exports).withColumn("month", month_start(parse_polish_date("purchase_datetime_raw")))
    closing = F.to_timestamp(F.date_add(F.add_months("month", 1), close_day - 1))
    arrival = F.struct(*ingest.ARRIVAL, "row_no")
    text = F.struct("item_price_eur_raw", "customer_shipping_eur_raw", "quantity_raw")
    lines = rows.where("month is not null").groupBy("month", *SALES_KEY).agg(
        F.max_by(text, arrival).alias("now"), F.max_by(text, F.when(F.col("exported_at") < closing, arrival)).alias("then"))
    now = lines.select("month", "then", "now.*").withColumn("current", worth).select("month", "then", "current")
    both = now.select("month", "current", F.col("then").isNotNull().alias("known"), "then.*").withColumn("reported", F.when(F.col("known"), worth))
    exact = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)")
    changed = F.col("known") & (F.col("reported") != F.col("current"))
    return both.groupBy("month").agg(
        exact("reported").alias("reported_eur"), F.count_if(~F.col("known")).alias("late_lines"), exact(F.when(~F.col("known"), F.col("current"))).alias("late_eur"),
        F.count_if(changed).alias("corrected_lines"), exact(F.when(changed, F.col("current") - F.col("reported"))).alias("corrected_eur"), exact("current").alias("current_eur"))


def revenue_fx_basis_gap(profit_lines: DataFrame, fx_month: DataFrame) -> DataFrame:
    """Per month, revenue at the fixed rate against revenue at the month's average rate."""
    monthly = profit_lines.groupBy(month_start("order_date").alias("month")).agg(
        F.sum("revenue_eur").alias("_eur"), F.sum("revenue_pln").alias("_fixed"))
    rated = attach_monthly_rate(monthly, fx_month, "month")
    at_month = (F.col("_eur") * F.col("_rate")).cast(AMOUNT)
    return rated.select("month", F.col("_eur").cast("double").alias("revenue_eur"),
                        F.col("_fixed").cast("double").alias("revenue_pln_fixed"),
                        at_month.cast("double").alias("revenue_pln_monthly"),
                        (at_month - F.col("_fixed")).cast("double").alias("gap_pln"))


def order_settlement_reconciliation(profit_lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per order, the revenue the reports count against what the ledger settled in EUR."""
    sales = profit_lines.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("revenue_eur").alias("_sales"))
    eur = ledger.filter((F.col("currency") == "EUR") & F.col("order_id").isNotNull()
                        & F.col("transaction_type").isin(ORDER_PAYMENT_TYPE, REFUND_TYPE))
    settled = eur.groupBy("order_id").agg(
        F.sum(F.when(F.col("transaction_type") == ORDER_PAYMENT_TYPE, _cents_to_eur("total"))).alias("_paid"),
        F.sum(F.when(F.col("transaction_type") == REFUND_TYPE, _cents_to_eur("total"))).alias("_refund"),
    )
    j = sales.join(settled, "order_id", "left")
    paid, refund = z("_paid"), z("_refund")
    return j.select("order_id", F.col("_sales").cast("double").alias("sales_revenue_eur"),
                    paid.cast("double").alias("paid_eur"), refund.cast("double").alias("refunded_eur"),
                    (paid + refund).cast("double").alias("net_settled_eur"),
                    (F.col("_sales") - paid - refund).cast("double").alias("gap_eur"))


def sales_by_ship_state(ledger: DataFrame) -> DataFrame:
    """Monthly orders, units and gross item value per delivery state, from the ledger."""
    rows = ledger.filter((F.col("transaction_type") == ORDER_PAYMENT_TYPE) & (F.col("currency") == "EUR"))
    return rows.groupBy(month_start(F.to_date("date_time")).alias("month"), "ship_state").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum(_cents_to_eur("retail_price")).cast("double").alias("retail_eur"),
    )


def label_cost_per_shipment_monthly(by_order: DataFrame, labels: DataFrame) -> DataFrame:
    """Monthly label spend per shipment in EUR and PLN."""
    orders = (by_order.filter(F.col("transaction_date").isNotNull())
              .groupBy(month_start("transaction_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("shipments"), F.sum("shipping_cost_eur").alias("_eur")))
    pln = labels.groupBy(month_start("date").alias("month")).agg(
        F.when(F.count("label_cost_pln") == F.count(F.lit(1)), F.sum("label_cost_pln")).alias("label_cost_pln"))
    j = orders.join(F.broadcast(pln), "month", "left")
    return j.select("month", "shipments", F.col("_eur").cast("double").alias("label_cost_eur"),
                    "label_cost_pln",
                    safe_ratio("_eur", "shipments").alias("cost_per_shipment_eur"),
                    safe_ratio("label_cost_pln", "shipments").alias("cost_per_shipment_pln"))


def monthly_finance(daily: DataFrame) -> DataFrame:
    """The daily P&L rolled up to calendar months."""
    return finance_rollup(daily, month_start("date"), "month")


def weekly_finance(daily: DataFrame) -> DataFrame:
    """The daily P&L rolled up to ISO weeks (Monday start) for the weekly review."""
    return finance_rollup(daily, F.to_date(F.date_trunc("week", "date")), "week")


def finance_rollup(daily: DataFrame, period: Column, name: str) -> DataFrame:
    """Sum the daily P&L per period; the margin uses only days that have a profit.

    Days are already one row each, so this is a small aggregation over a
    calendar-sized table.
    """
    has_profit = F.col("profit_pln_final").isNotNull()
    out = daily.groupBy(period.alias(name)).agg(
        F.sum("revenue_pln").alias("revenue_pln"),
        F.sum("cogs_pln").alias("cogs_pln"),
        F.sum("ads_cost_eur").alias("ads_cost_eur"),
        F.sum("ads_cost_pln").alias("ads_cost_pln"),
        F.sum("shipping_cost_pln").alias("shipping_cost_pln"),
        F.sum("shipping_labels_cost_pln").alias("shipping_labels_cost_pln"),
        F.sum("orders").alias("orders"),
        F.sum("products_sold").alias("products_sold"),
        F.sum("profit_pln_final").alias("profit_pln_final"),
        F.count(F.when(~has_profit, 1)).alias("days_without_profit"),
        F.sum(F.when(has_profit, F.col("revenue_pln"))).alias("_rev_with_profit"),
    )
    return out.withColumn("margin_final", safe_ratio("profit_pln_final", "_rev_with_profit")).drop("_rev_with_profit")


def ads_spend_by_month(ads: DataFrame, lines: DataFrame, fx_month: DataFrame,
                       rate: Decimal = marts.DEFAULT_REVENUE_RATE) -> DataFrame:
    """Monthly ad spend in EUR and PLN next to revenue, with the ad share of revenue.

    Ad days without sales count too. Spend converts at the month's rate and is NULL in
    PLN without one; revenue converts at the fixed ``rate``. Lines without a date form
    one row with a NULL month.
    """
    spend = ads.groupBy(month_start("data").alias("month")).agg(F.sum("wydatek_eur").alias("_ads"))
    sales = lines.groupBy(month_start("order_date").alias("month")).agg(F.sum("total_value").alias("_sales"))
    rated = attach_monthly_rate(spend.join(sales, "month", "full"), fx_month, "month")
    amounts = rated.select(
        "month", z("_ads").cast("decimal(28,4)").alias("ads_cost_eur"), "_rate", z("_sales").cast(AMOUNT).alias("revenue_eur"))
    amounts = amounts.withColumns({"ads_cost_pln": (F.col("ads_cost_eur") * F.col("_rate")).cast(AMOUNT),
                                   "revenue_pln": (F.col("revenue_eur") * F.lit(rate)).cast(AMOUNT)})
    out = amounts.withColumn("ad_share", safe_ratio("ads_cost_pln", "revenue_pln"))
    money = ["ads_cost_eur", "ads_cost_pln", "revenue_eur", "revenue_pln"]
    return marts.as_doubles(out, money).select("month", *money, "ad_share")


def ledger_entries(ledger: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The ledger's entries in their latest version, with ``columns`` and their type, order and order item.

    Ledger rows that share type, reference, order and order item are versions of one
    entry, of which the latest counts; a row without a reference is an entry of its own.
    """
    own = F.when(F.col("related_id").isNull(), F.col("row_hash")).alias("_own")
    latest = F.max_by(F.struct(*columns), F.struct("ingested_at", "row_hash")).alias("_latest")
    return (ledger.groupBy("transaction_type", "related_id", "order_id", "order_item_id", own).agg(latest)
            .select("transaction_type", "order_id", "order_item_id", "_latest.*"))


def payout_statement_monthly(ledger: DataFrame) -> DataFrame:
    """What the platform charged and paid out per month, currency and transaction type.

    Counts each entry once, in its latest version. Amounts keep their sign and currency,
    and a missing amount adds nothing.
    """
    amounts = ["subtotal", "service_fee_tax_incl", "shipping", "product_tax", "shipping_tax", "total"]
    entries = ledger_entries(ledger, ["date_time", "currency", *amounts])

    def total(*cols: str) -> Column:
        cents = sum((F.sum(z(c).cast("decimal(20,0)")) for c in cols[1:]), F.sum(z(cols[0]).cast("decimal(20,0)")))
        return (cents * F.lit(Decimal("0.01"))).cast("decimal(38,2)")

    return entries.groupBy(month_start(F.to_date("date_time")).alias("month"), "currency", "transaction_type").agg(
        F.count(F.lit(1)).alias("entries"),
        total("subtotal").alias("item_sales"),
        total("service_fee_tax_incl").alias("fees"),
        total("shipping").alias("shipping"),
        total("product_tax", "shipping_tax").alias("taxes"),
        total("total").alias("payout"),
        F.count(F.when(F.col("total").isNull(), 1)).alias("entries_without_total"),
    )


def product_settled_profit(ledger: DataFrame, fx_month: DataFrame, products: DataFrame) -> DataFrame:
    """What each product earned by the ledger: payments, its share of all other entries, less the cost of goods.

    Fees, refunds and labels of an order are shared among its payments by subtotal, or equally
    if no subtotal is positive. What belongs to no payment stands in the row without SKU, so that
    all rows together total the ledger. Units of orders with a refund carry no cost. An amount
    without a total, rate or known currency adds nothing; such payments are counted.

    Entries are summed per order and SKU before they meet, so neither a long order nor the
    entries without an order fill a task.
    """
    entries = attach_monthly_rate(ledger_entries(ledger, ["date_time", "currency", "sku", "quantity", "subtotal", "total"])
                                  .withColumn("_day", F.to_date("date_time")), fx_month, "_day")
    amount = F.when(F.col("currency") == "EUR", _cents_to_eur("total") * F.col("_rate")).when(F.col("currency") == "PLN", _cents_to_eur("total"))
    is_payment = F.col("transaction_type").eqNullSafe(ORDER_PAYMENT_TYPE)
    parts = (entries.select("order_id", is_payment.alias("is_payment"), F.when(is_payment, F.col("sku")).alias("sku"), "quantity",
                            "transaction_type", F.greatest(z("subtotal"), F.lit(0)).alias("weight"), amount.cast(AMOUNT).alias("amount"))
             .groupBy("order_id", "is_payment", "sku")
             .agg(F.sum("amount").alias("amount"), F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("entries"),
                  F.sum(F.when(F.col("amount").isNotNull(), F.col("quantity"))).alias("units"),
                  F.count(F.when(F.col("amount").isNull(), 1)).alias("without_amount"),
                  F.max(F.col("transaction_type").eqNullSafe(REFUND_TYPE)).alias("refund")))
    order, known = Window.partitionBy("order_id"), F.col("order_id").isNotNull()
    payment = F.col("is_payment")
    of_order = parts.withColumns({
        "_payments": F.sum(F.when(payment & known, F.col("entries"))).over(order),
        "_weight": F.sum(F.when(payment, F.col("weight"))).over(order),
        "_others": F.when(known, F.sum(F.when(~payment, F.col("amount"))).over(order)),
        "_refunded": known & F.max("refund").over(order),
    }).filter(payment | F.col("_payments").isNull())
    part = F.when(F.col("_weight") > 0, F.col("weight") / F.col("_weight")).otherwise(F.col("entries") / F.col("_payments"))
    by_sku = of_order.groupBy("sku").agg(
        z(F.sum(F.when(payment & ~F.col("_refunded"), F.col("units")))).alias("units"),
        z(F.sum(F.when(payment, F.col("amount")))).cast("double").alias("paid_pln"),
        z(F.sum(F.when(payment, F.col("_others").cast("double") * part).otherwise(F.col("amount").cast("double")))).alias("shared_pln"),
        z(F.sum(F.when(payment, F.col("without_amount")))).alias("payments_without_amount"))
    costs = products.select(F.col("sku_internal").alias("sku"), F.col("cogs_pln").alias("_cost"))
    return (by_sku.join(costs, "sku", "left")
            .withColumn("cogs_pln", (F.col("units") * z("_cost")).cast("double"))
            .select("sku", "units", "paid_pln", "shared_pln", "cogs_pln",
                    (F.col("paid_pln") + F.col("shared_pln") - F.col("cogs_pln")).alias("profit_pln"), "payments_without_amount"))


def product_margin_trend(pp: DataFrame) -> DataFrame:
    """Per SKU and month: totals, margin and the margin's change against the SKU's previous month.

    Product-days are first summed to SKU-months, so the window that finds the
    previous month sees at most one row per month for each SKU, however many
    lines a bestselling SKU carries. NULL SKUs form their own group.
    """
    monthly = pp.groupBy("sku", month_start("date").alias("month")).agg(
        F.sum("products_sold").alias("products_sold"),
        F.sum("revenue_pln").alias("revenue_pln"),
        F.sum("cogs_pln").alias("cogs_pln"),
        F.sum("shipping_cost_allocated_pln").alias("shipping_cost_allocated_pln"),
        F.sum("profit_pln_final").alias("profit_pln_final"),
    ).withColumn("margin_final", safe_ratio("profit_pln_final", "revenue_pln"))
    previous = F.lag("margin_final").over(Window.partitionBy("sku").orderBy("month"))
    return monthly.withColumn("margin_change", F.col("margin_final") - previous)


def top_products_daily(pp: DataFrame, k: int = 10) -> DataFrame:
    """The k most profitable products of each day."""
    ranked = top_k_per_group(
        pp.filter(F.col("profit_pln_final").isNotNull()), ["date"],
        [F.desc("profit_pln_final"), F.asc_nulls_last("sku"), F.asc_nulls_last("product_name")], k)
    return ranked.select("date", F.col("rank").cast("int"), "sku", "product_name", "profit_pln_final",
                         "revenue_pln", "products_sold")


def top_products_overall(pp: DataFrame, k: int = 20) -> DataFrame:
    """The k SKUs with the highest total profit over the whole period."""
    per_sku = pp.filter(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.max("product_name").alias("product_name"),
        F.sum("revenue_pln").alias("revenue_pln"),
        F.sum("profit_pln_final").alias("profit_pln_final"),
        F.sum("products_sold").alias("products_sold"),
    ).filter(F.col("profit_pln_final").isNotNull())
    ranked = top_k(per_sku, [F.desc("profit_pln_final"), F.asc("sku")], k)
    return ranked.select(F.col("rank").cast("int"), "sku", "product_name", "revenue_pln", "profit_pln_final",
                         "products_sold")


# ------------------------------------------------------ SQL statements for the tests
# DuckDB SQL stating some reports over the warehouse SQL of the marts module,
# used by the tests as an independent statement of the results.

STATUS_REVENUE_DAILY_SQL = f"""WITH {marts.mart_ctes()}
SELECT order_date, order_status, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(total_value) AS DOUBLE) AS revenue_eur
FROM sales_lines GROUP BY order_date, order_status"""

CANCELLATION_RATE_BY_SKU_SQL = f"""WITH {marts.mart_ctes()}
SELECT sku, count(*) AS lines,
       count(*) FILTER (WHERE order_status = 'Canceled') AS canceled_lines,
       count(*) FILTER (WHERE order_status = 'Returned') AS returned_lines,
       CAST(count(*) FILTER (WHERE order_status = 'Canceled') AS DOUBLE) / count(*) AS cancel_rate,
       CAST(count(*) FILTER (WHERE order_status = 'Returned') AS DOUBLE) / count(*) AS return_rate
FROM sales_lines GROUP BY sku"""

PRODUCT_LIFETIME_PROFIT_SQL = f"""WITH {marts.mart_ctes()}
SELECT sku, CAST(sum(products_sold) AS BIGINT) AS products_sold, sum(revenue_pln) AS revenue_pln,
       sum(cogs_pln) AS cogs_pln, sum(shipping_cost_allocated_pln) AS shipping_cost_allocated_pln,
       sum(profit_pln_final) AS profit_pln_final, count(DISTINCT date) AS days_sold,
       CASE WHEN sum(revenue_pln) <> 0 THEN sum(profit_pln_final) / sum(revenue_pln) END AS margin_final
FROM product_profit GROUP BY sku"""

MONTHLY_FINANCE_SQL = f"""WITH {marts.mart_ctes()}
SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(revenue_pln) AS revenue_pln, sum(cogs_pln) AS cogs_pln,
       sum(ads_cost_eur) AS ads_cost_eur, sum(ads_cost_pln) AS ads_cost_pln,
       sum(shipping_cost_pln) AS shipping_cost_pln, sum(shipping_labels_cost_pln) AS shipping_labels_cost_pln,
       CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(products_sold) AS BIGINT) AS products_sold,
       sum(profit_pln_final) AS profit_pln_final,
       count(*) FILTER (WHERE profit_pln_final IS NULL) AS days_without_profit,
       CASE WHEN sum(revenue_pln) FILTER (WHERE profit_pln_final IS NOT NULL) <> 0
            THEN sum(profit_pln_final) / sum(revenue_pln) FILTER (WHERE profit_pln_final IS NOT NULL) END
         AS margin_final
FROM daily_finance GROUP BY 1"""

WEEKLY_FINANCE_SQL = MONTHLY_FINANCE_SQL.replace(
    "CAST(date_trunc('month', date) AS DATE) AS month", "CAST(date_trunc('week', date) AS DATE) AS week")

PRODUCT_MARGIN_TREND_SQL = f"""WITH {marts.mart_ctes()}
SELECT *, margin_final - lag(margin_final) OVER (PARTITION BY sku ORDER BY month) AS margin_change
FROM (SELECT sku, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(products_sold) AS BIGINT) AS products_sold,
             sum(revenue_pln) AS revenue_pln, sum(cogs_pln) AS cogs_pln,
             sum(shipping_cost_allocated_pln) AS shipping_cost_allocated_pln, sum(profit_pln_final) AS profit_pln_final,
             CASE WHEN sum(revenue_pln) <> 0 THEN sum(profit_pln_final) / sum(revenue_pln) END AS margin_final
      FROM product_profit GROUP BY 1, 2)"""

ADS_SPEND_BY_MONTH_SQL = f"""WITH {marts.mart_ctes()}
SELECT *, ads_cost_pln / NULLIF(revenue_pln, 0) AS ad_share
FROM (SELECT CAST(coalesce(a.month, s.month) AS DATE) AS month, CAST(coalesce(ads, 0) AS DOUBLE) AS ads_cost_eur,
             CAST(coalesce(ads, 0) AS DOUBLE) * CAST(eur_pln_avg AS DOUBLE) AS ads_cost_pln,
             CAST(coalesce(sales, 0) AS DOUBLE) AS revenue_eur,
             CAST(coalesce(sales, 0) AS DOUBLE) * {marts.DEFAULT_REVENUE_RATE} AS revenue_pln
      FROM (SELECT date_trunc('month', data) AS month, sum(wydatek_eur) AS ads FROM ads_clean GROUP BY 1) a
      FULL JOIN (SELECT date_trunc('month', order_date) AS month, sum(total_value) AS sales
                 FROM sales_lines GROUP BY 1) s ON a.month = s.month
      LEFT JOIN fx_monthly f ON f.month_start_date = coalesce(a.month, s.month))"""

PAYOUT_STATEMENT_MONTHLY_SQL = f"""WITH {marts.mart_ctes()},
versions AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_type, related_id, order_id, order_item_id
                               ORDER BY ingested_at DESC, row_hash DESC) AS version
  FROM shipping_raw)
SELECT CAST(date_trunc('month', date_time) AS DATE) AS month, currency, transaction_type, count(*) AS entries,
       sum(coalesce(subtotal, 0)) / 100 AS item_sales, sum(coalesce(service_fee_tax_incl, 0)) / 100 AS fees,
       sum(coalesce(shipping, 0)) / 100 AS shipping,
       sum(coalesce(product_tax, 0) + coalesce(shipping_tax, 0)) / 100 AS taxes,
       sum(coalesce(total, 0)) / 100 AS payout, count(*) FILTER (WHERE total IS NULL) AS entries_without_total
FROM versions WHERE related_id IS NULL OR version = 1 GROUP BY 1, 2, 3"""

PRODUCT_SETTLED_PROFIT_SQL = f"""WITH {marts.mart_ctes()},
entries AS (
  SELECT v.*, v.transaction_type IS NOT DISTINCT FROM 'Order Payment' AS payment, greatest(coalesce(v.subtotal, 0), 0) AS weight,
         CAST(v.total AS DOUBLE) / 100 * CASE v.currency WHEN 'EUR' THEN CAST(f.eur_pln_avg AS DOUBLE) WHEN 'PLN' THEN 1 END AS amount
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_type, related_id, order_id, order_item_id
                                     ORDER BY ingested_at DESC, row_hash DESC) AS version FROM shipping_raw) v
  LEFT JOIN fx_monthly f ON f.month_start_date = date_trunc('month', v.date_time)
  WHERE v.related_id IS NULL OR v.version = 1),
others AS (
  SELECT order_id, sum(amount) AS amount, bool_or(transaction_type = 'Refund') AS refunded
  FROM entries WHERE NOT payment GROUP BY order_id),
payments AS (
  SELECT e.*, coalesce(o.refunded, false) AS refunded, o.amount * CASE
           WHEN sum(weight) OVER w > 0 THEN weight / sum(weight) OVER w ELSE 1 / count(*) OVER w END AS shared
  FROM entries e LEFT JOIN others o USING (order_id) WHERE payment WINDOW w AS (PARTITION BY e.order_id)),
parts AS (
  SELECT sku, amount AS paid, shared, CASE WHEN amount IS NOT NULL AND NOT refunded THEN quantity END AS units,
         CAST(amount IS NULL AS BIGINT) AS without_amount FROM payments
  UNION ALL
  SELECT NULL, 0, amount, 0, 0 FROM others
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM payments WHERE order_id IS NOT NULL))
SELECT sku, units, paid_pln, shared_pln, cogs_pln, paid_pln + shared_pln - cogs_pln AS profit_pln, payments_without_amount
FROM (SELECT s.sku, units, paid_pln, shared_pln, CAST(units * coalesce(p.cogs_pln, 0) AS DOUBLE) AS cogs_pln, payments_without_amount
      FROM (SELECT sku, CAST(coalesce(sum(units), 0) AS BIGINT) AS units, coalesce(sum(paid), 0) AS paid_pln,
                   coalesce(sum(shared), 0) AS shared_pln, CAST(sum(without_amount) AS BIGINT) AS payments_without_amount
            FROM parts GROUP BY sku) s LEFT JOIN products_clean p ON s.sku = p.sku_internal)"""
