"""Clean tables and marts against an independent DuckDB statement of them."""

from __future__ import annotations

import pytest

import profitlane.queries as q
from profitlane.plans import checks, clean, marts, reports
from tests.conftest import assert_same_rows, duck

CASES = {
    "fx_monthly": (q.fx_monthly, clean.FX_MONTHLY_SQL, ["month_start_date"]),
    "fx_daily": (q.fx_daily, clean.FX_DAILY_SQL, ["date"]),
    "products_clean": (q.products_clean, clean.PRODUCTS_CLEAN_SQL, ["sku_internal"]),
    "ads_clean": (q.ads_clean, marts.ADS_CLEAN_SQL, ["data"]),
    "shipping_by_order": (q.shipping_by_order, marts.SHIPPING_BY_ORDER_SQL, ["order_id"]),
    "shipping_daily": (q.shipping_daily, marts.SHIPPING_DAILY_SQL, ["date"]),
    "labels_daily": (q.labels_daily, marts.LABELS_DAILY_SQL, ["date"]),
    "daily_finance": (q.daily_finance, marts.DAILY_FINANCE_SQL, ["date"]),
    "product_profit": (q.product_profit, marts.PRODUCT_PROFIT_SQL, ["date", "sku", "product_name"]),
    "qa_cogs_completeness": (q.qa_cogs_completeness, checks.QA_COGS_COMPLETENESS_SQL,
                             ["sku", "product_name", "cogs_pln"]),
    "qa_fx_coverage": (q.qa_fx_coverage, checks.QA_FX_COVERAGE_SQL, ["date"]),
    "qa_ads_profile": (q.qa_ads_profile, checks.QA_ADS_PROFILE_SQL, ["row_count"]),
    "qa_invalid_quantities": (q.qa_invalid_quantities, checks.QA_INVALID_QUANTITIES_SQL,
                              ["order_id", "sku_raw", "purchase_datetime_raw"]),
    "status_revenue_daily": (q.status_revenue_daily, reports.STATUS_REVENUE_DAILY_SQL,
                             ["order_date", "order_status"]),
    "cancellation_rate_by_sku": (q.cancellation_rate_by_sku, reports.CANCELLATION_RATE_BY_SKU_SQL, ["sku"]),
    "product_lifetime_profit": (q.product_lifetime_profit, reports.PRODUCT_LIFETIME_PROFIT_SQL, ["sku"]),
    "monthly_finance": (q.monthly_finance, reports.MONTHLY_FINANCE_SQL, ["month"]),
    "weekly_finance": (q.weekly_finance, reports.WEEKLY_FINANCE_SQL, ["week"]),
    "product_margin_trend": (q.product_margin_trend, reports.PRODUCT_MARGIN_TREND_SQL, ["sku", "month"]),
    "ads_spend_by_month": (q.ads_spend_by_month, reports.ADS_SPEND_BY_MONTH_SQL, ["month"]),
    "payout_statement_monthly": (q.payout_statement_monthly, reports.PAYOUT_STATEMENT_MONTHLY_SQL,
                                 ["month", "currency", "transaction_type"]),
    "product_settled_profit": (q.product_settled_profit, reports.PRODUCT_SETTLED_PROFIT_SQL, ["sku"]),
}


@pytest.mark.parametrize("name", list(CASES))
def test_matches_sql(spark, small_dir, name):
    query, sql, key = CASES[name]
    assert_same_rows(query(spark, small_dir), duck(small_dir), sql, key)


def test_line_profit_matches_sql(spark, small_dir):
    got = q.line_profit(spark, small_dir)
    con = duck(small_dir)
    n = con.execute(f"SELECT count(*) FROM ({marts.LINE_PROFIT_SQL})").fetchone()[0]
    assert got.count() == n
    s = got.agg({"revenue_pln": "sum", "total_cost_pln": "sum", "profit_pln": "sum"}).collect()[0]
    w = con.execute(f"SELECT sum(revenue_pln), sum(total_cost_pln), sum(profit_pln) "
                    f"FROM ({marts.LINE_PROFIT_SQL})").fetchone()
    assert s["sum(revenue_pln)"] == pytest.approx(float(w[0]))
    assert s["sum(total_cost_pln)"] == pytest.approx(float(w[1]))
    assert s["sum(profit_pln)"] == pytest.approx(float(w[2]))


def test_sales_lines_key_columns(spark, small_dir):
    got = q.sales_lines(spark, small_dir)
    con = duck(small_dir)
    want = con.execute(f"SELECT count(*), sum(total_value), count(order_date), count(quantity) "
                       f"FROM ({marts.SALES_LINES_SQL})").fetchone()
    s = got.selectExpr("count(*)", "sum(total_value)", "count(order_date)", "count(quantity)").collect()[0]
    assert s[0] == want[0] and s[2] == want[2] and s[3] == want[3]
    assert s[1] == pytest.approx(float(want[1]))


def test_product_allocation_sums_to_day_shipping(spark, small_dir):
    pp = q.product_profit(spark, small_dir)
    sd = q.shipping_daily(spark, small_dir)
    per_day = pp.groupBy("date").agg({"shipping_cost_allocated_pln": "sum", "revenue_pln": "sum"})
    joined = per_day.join(sd, "date").filter("`sum(revenue_pln)` <> 0 AND shipping_cost_pln IS NOT NULL")
    for r in joined.collect():
        assert r["sum(shipping_cost_allocated_pln)"] == pytest.approx(r["shipping_cost_pln"], rel=1e-9, abs=1e-6)


# Queries that read neither master sheet also run on the odd tables, whose
# product and rate sheets hold conflicting copies on purpose.
WITHOUT_MASTERS = ["ads_clean", "shipping_by_order", "qa_ads_profile", "qa_invalid_quantities",
                   "status_revenue_daily", "cancellation_rate_by_sku", "payout_statement_monthly"]


@pytest.mark.parametrize("name", WITHOUT_MASTERS)
def test_matches_sql_on_odd_tables(spark, name):
    from tests.conftest import data_dir
    odd = data_dir("odd")
    query, sql, key = CASES[name]
    assert_same_rows(query(spark, odd), duck(odd), sql, key)
