"""Calendar operators: month keys, month-to-day expansion, monthly rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_start(c: str | Column) -> Column:
    """First day of the date's calendar month, as a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def expand_months_to_days(df: DataFrame, month_col: str, date_col: str = "date") -> DataFrame:
    """One row per calendar day of each row's month (leap years respected)."""
    m = F.col(month_col)
    return df.withColumn(date_col, F.explode(F.sequence(m, F.last_day(m), F.expr("INTERVAL 1 DAY"))))


def attach_monthly_rate(df: DataFrame, fx_monthly: DataFrame, date_col: str,
                        rate_col: str = "eur_pln_avg", out: str = "_rate") -> DataFrame:
    """Left-join the rate of each row's calendar month; a missing month gives NULL.

    ``fx_monthly`` holds at most one row per calendar month, so it is
    broadcast: its size is bounded by the calendar, not by the data volume.
    """
    rates = fx_monthly.select(F.col("month_start_date").alias("_fx_month"),
                              F.col(rate_col).cast("decimal(18,9)").alias(out))
    return (df.withColumn("_fx_month", month_start(date_col))
            .join(F.broadcast(rates), "_fx_month", "left")
            .drop("_fx_month"))
