"""Typed parsing of locale-formatted money, decimals, dates and times.

A ``strict`` parser fails the Spark job on text it cannot read (through
``raise_error``, evaluated per row inside the generated code); a lenient
parser returns NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from profitlane.functions.cells import col_of

MONEY = "decimal(18,4)"
PRICE = "decimal(20,6)"
RATE = "decimal(38,9)"

# Polish month abbreviations used in purchase timestamps, months 1 to 12
# ("maj" is written without a dot).
POLISH_MONTH_TOKENS = (
    "sty.", "lut.", "mar.", "kwi.", "maj", "cze.",
    "lip.", "sie.", "wrz.", "paź.", "lis.", "gru.",
)


def strict_or_null(parsed: Column, source: Column, message: str, strict: bool) -> Column:
    """Raise when ``source`` holds text but ``parsed`` is NULL, if strict."""
    if not strict:
        return parsed
    return F.when(
        source.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(message + ": "), source)),
    ).otherwise(parsed)


def parse_money(c: str | Column, strict: bool = True, dtype: str = PRICE) -> Column:
    """Read ``12,34 €``, ``1 234,50 €`` or ``€12,34`` as a decimal.

    ``€`` and ASCII spaces are deleted and the comma is the decimal point.
    NULL stays NULL.
    """
    src = col_of(c)
    text = F.replace(F.translate(src, "€ ", ""), F.lit(","), F.lit("."))
    parsed = text.try_cast(dtype)
    return strict_or_null(parsed, src, "unreadable amount", strict)


def parse_decimal_comma(c: str | Column, dtype: str = MONEY) -> Column:
    """Comma read as decimal point, then a safe decimal cast (NULL if unreadable)."""
    return F.replace(col_of(c), F.lit(","), F.lit(".")).try_cast(dtype)


def parse_polish_date(c: str | Column, strict: bool = True) -> Column:
    """Date from ``31 gru. 2025, 23:48 CET(UTC+1)``.

    Only the text before the first comma counts (time and zone are ignored);
    it is read as day, Polish month token and year.
    """
    src = col_of(c)
    head = F.trim(F.substring_index(src, ",", 1))
    parts = F.split(F.regexp_replace(head, r"\s+", " "), " ")
    month_of = F.create_map(
        *[x for i, tok in enumerate(POLISH_MONTH_TOKENS) for x in (F.lit(tok), F.lit(i + 1))]
    )
    month = F.try_element_at(month_of, F.try_element_at(parts, F.lit(2)))
    text = F.when(
        (F.size(parts) == 3) & month.isNotNull(),
        F.concat_ws(" ", F.try_element_at(parts, F.lit(1)), month.cast("string"),
                    F.try_element_at(parts, F.lit(3))),
    )
    parsed = F.try_to_date(text, "d M yyyy")
    return strict_or_null(parsed, src, "unreadable purchase date", strict)


def parse_month_start(c: str | Column, strict: bool = True) -> Column:
    """First day of a month written ``YYYY-MM``."""
    src = col_of(c)
    parsed = F.when(src.rlike(r"^[0-9]{4}-[0-9]{1,2}$"), F.try_to_date(src, "yyyy-M"))
    return strict_or_null(parsed, src, "unreadable month", strict)


def parse_iso_date(c: str | Column) -> Column:
    """Date written exactly ``YYYY-MM-DD``, else NULL."""
    src = col_of(c)
    return F.when(src.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(src, "yyyy-MM-dd"))


def parse_iso_timestamp(c: str | Column) -> Column:
    """Timestamp written exactly ``YYYY-MM-DD HH:MM:SS`` (read in the session
    time zone, UTC for this library), else NULL."""
    src = col_of(c)
    return F.when(
        src.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        F.try_to_timestamp(src, F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def z(c: str | Column) -> Column:
    """``coalesce(x, 0)``."""
    return F.coalesce(col_of(c), F.lit(0))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """Double ratio, NULL when the denominator is 0 or NULL."""
    n = col_of(num).cast("double")
    d = col_of(den).cast("double")
    return F.when(d != 0, n / d)
