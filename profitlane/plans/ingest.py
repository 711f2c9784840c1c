"""Landing of sheet exports into the three raw tables.

An export DataFrame may hold any number of sheet snapshots (``export_id``
with its ``exported_at``). Arrival order is ascending ``(exported_at,
export_id)``. Each ingest expresses "apply every export in arrival order"
as one aggregation per key instead of a loop over exports, so the whole
history merges in a single shuffle; the same functions merge a batch into an
existing raw table for hourly or streaming runs.

``by`` names columns beside the sheet's own that belong to every key, such as the
sales channel. They must be filled; exports of different channels never touch.

With ``cleaned`` the exports are rows that :func:`sales_batch_rows`, :func:`ads_batch_rows` or
:func:`ledger_batch_rows` made, so that a stream can clean its rows before they come in batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from profitlane.functions.cells import all_null, canonical_names, clean_cells, integer_or_null, is_minus_integer_text
from profitlane.functions.fingerprint import row_fingerprint
from profitlane.functions.parsing import parse_iso_timestamp
from profitlane.operators.dedupe import latest_per_key
from profitlane.operators.merge import in_order, insert_or_touch, upsert_latest
from profitlane.sources.exports import (
    ADS_COLUMNS,
    ADS_KEY_CANDIDATES,
    EXPORT_META,
    LEDGER_BIGINT_COLUMNS,
    LEDGER_COLUMNS,
    SALES_COLUMNS,
    SALES_KEY,
    SALES_PAYLOAD,
    SALES_RAW_COLUMNS,
)

ARRIVAL = ("exported_at", "export_id")

SALES_RAW_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in SALES_RAW_COLUMNS]
    + [StructField("ingested_at", TimestampType(), True)]
)
#: The table as it is stored: with the export each line comes from, so that an older one can't replace it.
SALES_STORED_SCHEMA = StructType([*SALES_RAW_SCHEMA.fields, StructField("export_id", LongType(), True)])
ADS_RAW_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in ADS_COLUMNS]
    + [StructField("ingested_at", TimestampType(), True)]
)


def bind_cells(exports: DataFrame, cells: tuple[str, ...], by_position: bool, by: Sequence[str] = ()) -> DataFrame:
    """Name an export's sheet cells and keep its metadata columns.

    With ``by_position`` the first ``len(cells)`` non-metadata columns are
    taken in order whatever their header says (the fixed sales layout);
    otherwise headers are canonicalised and matched by name.
    """
    sheet_cols = [c for c in exports.columns if c not in (*EXPORT_META, *by)]
    meta = [F.col(m) for m in (*by, *EXPORT_META) if m in exports.columns]
    if by_position:
        if len(sheet_cols) < len(cells):
            raise ValueError(f"export has {len(sheet_cols)} sheet columns, expected {len(cells)}")
        picked = [F.col(f"`{src}`").cast("string").alias(name) for src, name in zip(sheet_cols, cells)]
        return exports.select(*picked, *meta)
    names = dict(zip(sheet_cols, canonical_names(sheet_cols)))
    by_name = {canon: src for src, canon in names.items()}
    missing = [c for c in cells if c not in by_name]
    if missing:
        raise ValueError(f"export lacks columns {missing}")
    return exports.select(*[F.col(f"`{by_name[c]}`").cast("string").alias(c) for c in cells], *meta)


# --------------------------------------------------------------------- sales

def sales_rows(exports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cleaned sales export rows: cells trimmed, empty text NULL, metadata kept.

    Rows without an order id are kept here with ``_dropped`` set so that
    audits can count them; :func:`sales_batch_rows` removes them.
    """
    df = clean_cells(bind_cells(exports, SALES_COLUMNS, True, by), SALES_COLUMNS)
    return df.withColumn("_dropped", F.col("order_id").isNull())


def sales_batch_rows(exports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return sales_rows(exports, by).filter(~F.col("_dropped")).drop("_dropped")


def sales_export_winners(rows: DataFrame) -> DataFrame:
    """One row per key and export: the row with the highest ``row_no``."""
    return latest_per_key(rows, [*SALES_KEY, "export_id", "exported_at"], ["row_no"],
                          values=list(SALES_PAYLOAD) + ["row_no"])


def merge_sales(exports: DataFrame, target: DataFrame | None = None, batch: DataFrame | None = None,
                by: Sequence[str] = (), cleaned: bool = False) -> DataFrame:
    """Upsert sales exports into the stored order-line table.

    Per key, the latest export holding it (its highest ``row_no`` there)
    supplies every value, NULLs included, and ``ingested_at`` is that
    export's ``exported_at``. With ``target`` the result also keeps every
    stored key, replaced only where the export isn't older: applying old
    exports again changes nothing. ``batch`` stands for exports already
    merged among themselves.
    """
    schema = StructType([*[StructField(c, StringType(), True) for c in by], *SALES_STORED_SCHEMA.fields])
    if batch is None:
        rows = exports if cleaned else sales_batch_rows(exports, by)
        if target is None:
            latest = latest_per_key(rows, [*by, *SALES_KEY], [*ARRIVAL, "row_no"], values=[*SALES_PAYLOAD, *ARRIVAL])
            return latest.withColumnRenamed("exported_at", "ingested_at").select(*schema.fieldNames())
        batch = in_order(rows.withColumnRenamed("exported_at", "ingested_at"), "row_no")
    if target is None:
        return batch
    merged = upsert_latest(add_missing_columns(target, schema), batch, [*by, *SALES_KEY], ["ingested_at", "export_id"])
    return merged.select(*schema.fieldNames())


def ingest_sales(exports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The raw order-line table of all ``exports``: one row per line, as the latest export holding it has it."""
    return merge_sales(exports, by=by).select(*by, *SALES_RAW_SCHEMA.fieldNames())


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add columns of ``schema`` that ``df`` lacks, as typed NULLs (old rows hold NULL)."""
    have = set(df.columns)
    extra = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in have}
    out = df.withColumns(extra) if extra else df
    return out.select(*[f.name for f in schema.fields])


# ----------------------------------------------------------------------- ads

def ads_key_column(columns: list[str]) -> str:
    """The ads key: ``data`` before ``date``; an export with neither fails."""
    canon = canonical_names([c for c in columns if c not in EXPORT_META])
    for k in ADS_KEY_CANDIDATES:
        if k in canon:
            return k
    raise ValueError("ads export has no key column (data or date)")


def ads_rows(exports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cleaned ads rows with ``_blank`` (wholly blank) flagged.

    Headers are canonicalised; the detected key column is named ``data``.
    """
    sheet_cols = [c for c in exports.columns if c not in (*EXPORT_META, *by)]
    key = ads_key_column(sheet_cols)
    canon = dict(zip(sheet_cols, canonical_names(sheet_cols)))
    named = exports.select(
        *[F.col(f"`{c}`").alias("data" if canon[c] == key else canon[c]) for c in sheet_cols
          if not (canon[c] == "data" and key != "data")],
        *[F.col(m) for m in (*by, *EXPORT_META) if m in exports.columns])
    cells = (*ADS_COLUMNS, *new_ads_columns(named, by))
    df = clean_cells(bind_cells(named, cells, False, by), cells)
    return df.withColumn("_blank", all_null(cells))


def new_ads_columns(rows: DataFrame, by: Sequence[str] = ()) -> list[str]:
    """Names of the columns that the ads sheet has gained, in sheet order."""
    known = {*ADS_COLUMNS, *EXPORT_META, *by, "ingested_at", "month", "_blank"}
    return [name for name in canonical_names([c for c in rows.columns if c not in known]) if name not in known]


def ads_batch_rows(exports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return ads_rows(exports, by).filter(~F.col("_blank") & F.col("data").isNotNull()).drop("_blank")


def ads_rejected_exports(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exports holding one day more than once; they are rejected whole."""
    return (rows.groupBy(*by, "export_id", "data").count().filter(F.col("count") > 1)
            .select(*by, "export_id").distinct())


def ingest_ads(exports: DataFrame, target: DataFrame | None = None, batch: DataFrame | None = None,
               by: Sequence[str] = (), cleaned: bool = False) -> DataFrame:
    """Insert unseen ad days; a known day only gets a fresh ``ingested_at``.

    Values come from the earliest accepted export holding the day (first
    values win, later restatements are ignored); ``ingested_at`` is the
    ``exported_at`` of the latest accepted export holding it. Columns that
    the sheet has gained join the table, and stay NULL on days inserted
    without them. ``batch`` stands for exports already merged among themselves.
    """
    if batch is None:
        rows = exports if cleaned else ads_batch_rows(exports, by)
        # An export has a row per day, so it is small enough to be looked at as a whole.
        copies = F.count("*").over(Window.partitionBy(*by, "export_id", "data"))
        most = F.max("_copies").over(Window.partitionBy(*by, "export_id"))
        accepted = rows.withColumn("_copies", copies).withColumn("_copies", most).where("_copies = 1").drop("_copies")
        values = [c for c in (*ADS_COLUMNS, *new_ads_columns(rows, by)) if c != "data"]
        batch = (accepted.groupBy(*by, "data")
                 .agg(F.min_by(F.struct(*values), F.struct(*ARRIVAL, "row_no")).alias("_v"),
                      F.max("exported_at").alias("ingested_at"))
                 .select(*by, "data", *[F.col("_v." + c).alias(c) for c in values], "ingested_at"))
    if target is None:
        return batch
    gained = dict.fromkeys([*new_ads_columns(target, by), *new_ads_columns(batch, by)])
    texts = lambda names: [StructField(c, StringType(), True) for c in names]
    schema = StructType([*texts(by), *ADS_RAW_SCHEMA.fields[:-1], *texts(gained), ADS_RAW_SCHEMA.fields[-1]])
    return insert_or_touch(add_missing_columns(target, schema), add_missing_columns(batch, schema), [*by, "data"])


# ------------------------------------------------------------------ shipping

def _ledger_type(c: str):
    if c == "date_time":
        return TimestampType()
    if c in LEDGER_BIGINT_COLUMNS:
        return LongType()
    return StringType()


LEDGER_RAW_SCHEMA = StructType(
    [StructField(c, _ledger_type(c), True) for c in LEDGER_COLUMNS]
    + [StructField("ingested_at", TimestampType(), True), StructField("row_hash", StringType(), True)]
)


def ledger_rows(exports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cleaned ledger rows with their ``row_hash`` and ``_blank`` flag.

    The fingerprint is taken over the cleaned text, before any typing.
    """
    df = clean_cells(bind_cells(exports, LEDGER_COLUMNS, False, by), LEDGER_COLUMNS)
    return df.withColumns({"row_hash": row_fingerprint(LEDGER_COLUMNS),
                           "_blank": all_null(LEDGER_COLUMNS)})


def type_ledger(df: DataFrame) -> DataFrame:
    """Type cleaned ledger text: ISO timestamps and integer cents, else NULL."""
    typed = {"date_time": parse_iso_timestamp("date_time")}
    typed.update({c: integer_or_null(c, is_minus_integer_text) for c in LEDGER_BIGINT_COLUMNS})
    return df.withColumns(typed)


def ledger_batch_rows(exports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return type_ledger(ledger_rows(exports, by).filter(~F.col("_blank"))).drop("_blank")


def merged_ledger(exports: DataFrame, columns: Sequence[str] = LEDGER_COLUMNS, by: Sequence[str] = (),
                  cleaned: bool = False) -> DataFrame:
    """The typed ledger of all ``exports``, one row per fingerprint, with only the named ledger columns.

    Cells that hold the fingerprint's separator can give two different rows one
    fingerprint; all fields then come from the row that arrived first. The fields travel
    as one value, so readers that use different ones still share a single merge.
    """
    rows = exports if cleaned else ledger_batch_rows(exports, by)
    merged = rows.groupBy(*by, "row_hash").agg(F.min_by(F.struct(*columns), F.struct(*ARRIVAL, "row_no")).alias("_row"),
                                               F.max("exported_at").alias("ingested_at"))
    return merged.select(*by, "_row.*", "ingested_at", "row_hash")


def ingest_shipping(exports: DataFrame, target: DataFrame | None = None, batch: DataFrame | None = None,
                    by: Sequence[str] = (), cleaned: bool = False) -> DataFrame:
    """Add unseen ledger rows, keyed by fingerprint, into the typed raw ledger.

    One row per distinct ``row_hash``: identical rows count once and an
    edited row stands beside its earlier version. ``ingested_at`` is the
    ``exported_at`` of the latest export holding the hash. ``batch`` stands
    for exports already merged among themselves.
    """
    if target is None:
        return batch if batch is not None else merged_ledger(exports, by=by, cleaned=cleaned)
    if batch is None:
        rows = in_order(exports if cleaned else ledger_batch_rows(exports, by), *ARRIVAL, "row_no")
        batch = rows.withColumnRenamed("exported_at", "ingested_at")
    return insert_or_touch(target.select(*by, *LEDGER_RAW_SCHEMA.fieldNames()), batch, [*by, "row_hash"],
                           stamp="ingested_at")


# ------------------------------------------------------ SQL statements for the tests
# DuckDB SQL stating the same three merges over the export tables, used by
# the tests as an independent statement of the results. Each ``*_CTE`` is a
# named common table expression that later SQL (clean tables, marts) reuses.

# White space trimmed from both ends of a cell (Unicode separators, the
# vertical tab, NEL and the byte-order mark), as an RE2 pattern.
SQL_EDGE_SPACE = r"^[\s\x{0B}\x{85}\pZ\x{FEFF}]+|[\s\x{0B}\x{85}\pZ\x{FEFF}]+$"


def sql_clean(c: str) -> str:
    """DuckDB expression: cell ``c`` trimmed, empty text as NULL, named ``c``."""
    return "NULLIF(regexp_replace(" + c + ", '" + SQL_EDGE_SPACE + "', '', 'g'), '') AS " + c


SALES_RAW_CTE = f"""
sales_raw AS (
  SELECT {", ".join(SALES_RAW_COLUMNS)}, CAST(exported_at AS TIMESTAMP) AS ingested_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, sku_raw, purchase_datetime_raw
                                 ORDER BY exported_at DESC, export_id DESC, row_no DESC) AS rn
    FROM (SELECT {", ".join(sql_clean(c) for c in SALES_COLUMNS)}, export_id, exported_at, row_no
          FROM sales_export) cleaned
    WHERE order_id IS NOT NULL) ranked
  WHERE rn = 1)"""

INGEST_SALES_SQL = f"WITH {SALES_RAW_CTE}\nSELECT * FROM sales_raw"

ADS_RAW_CTE = f"""
ads_rows AS (
  SELECT {", ".join(sql_clean(c) for c in ADS_COLUMNS)}, export_id, exported_at, row_no
  FROM ads_export),
ads_rejected AS (
  SELECT DISTINCT export_id FROM ads_rows WHERE data IS NOT NULL
  GROUP BY export_id, data HAVING count(*) > 1),
ads_raw AS (
  SELECT {", ".join(ADS_COLUMNS)}, ingested_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY data ORDER BY exported_at, export_id, row_no) AS rn,
           CAST(max(exported_at) OVER (PARTITION BY data) AS TIMESTAMP) AS ingested_at
    FROM ads_rows
    WHERE data IS NOT NULL AND export_id NOT IN (SELECT export_id FROM ads_rejected)) ranked
  WHERE rn = 1)"""

INGEST_ADS_SQL = f"WITH {ADS_RAW_CTE}\nSELECT * FROM ads_raw"


def _sql_ledger_typed(c: str) -> str:
    if c == "date_time":
        return ("CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
                "THEN TRY_STRPTIME(date_time, '%Y-%m-%d %H:%M:%S') END AS date_time")
    if c in LEDGER_BIGINT_COLUMNS:
        return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END AS {c}"
    return c


SHIPPING_RAW_CTE = f"""
ledger_rows AS (
  SELECT *, md5(concat_ws('|', {", ".join(f"coalesce({c}, '')" for c in LEDGER_COLUMNS)})) AS row_hash
  FROM (SELECT {", ".join(sql_clean(c) for c in LEDGER_COLUMNS)}, export_id, exported_at, row_no
        FROM shipping_export) cleaned
  WHERE coalesce({", ".join(LEDGER_COLUMNS)}) IS NOT NULL),
shipping_raw AS (
  SELECT {", ".join(_sql_ledger_typed(c) for c in LEDGER_COLUMNS)}, ingested_at, row_hash
  FROM (
    SELECT *, row_number() OVER (PARTITION BY row_hash ORDER BY exported_at, export_id, row_no) AS rn,
           CAST(max(exported_at) OVER (PARTITION BY row_hash) AS TIMESTAMP) AS ingested_at
    FROM ledger_rows) ranked
  WHERE rn = 1)"""

INGEST_SHIPPING_SQL = f"WITH {SHIPPING_RAW_CTE}\nSELECT * FROM shipping_raw"
