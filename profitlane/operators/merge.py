"""Merges of a batch into a raw table, as pure DataFrame functions.

Each returns the new state of the target; nothing is deleted. The target
and the batch are unioned and reduced per key with one aggregation, which
shuffles both sides once on the key (like a join would), treats NULL keys as
equal, and aggregates partially before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Stored rows come first, then batch rows. Several batches at once bring their own order, a number from 1 or a struct.
_SIDE = "_merge_side"


def _union(target: DataFrame, batch: DataFrame) -> DataFrame:
    cols = target.columns
    missing = [c for c in cols if c not in batch.columns]
    if missing:
        raise ValueError(f"batch lacks target columns {missing}")
    order = batch.schema[_SIDE].dataType if _SIDE in batch.columns else None
    # A struct of NULLs sorts before all others.
    stored = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in order]) if isinstance(order, StructType) else F.lit(0)
    return target.withColumn(_SIDE, stored).unionByName(batch.select(*cols, F.col(_SIDE) if order is not None else F.lit(1).alias(_SIDE)))


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """A batch that may hold several rows per key, to be merged as if row by row in this order."""
    return rows.withColumn(_SIDE, F.struct(*order))


def upsert_latest(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                  version: Sequence[str] = ("ingested_at",)) -> DataFrame:
    """Replace stored rows by batch rows of the same key, in full; insert new keys.

    ``batch`` must hold one row per key, or its rows :func:`in_order`. A batch row wins over the
    stored row unless the stored ``version`` is newer, so applying an older
    export late cannot roll a line back (if the version tells all exports
    apart); a stored row with a NULL version
    (written before the audit column existed) always loses.
    """
    both = _union(target, batch)
    values = [c for c in target.columns if c not in keys]
    w = F.max_by(F.struct(*[F.col(c) for c in values]),
                 F.struct(*version, _SIDE)).alias("_w")
    return both.groupBy(*keys).agg(w).select(*keys, *[F.col("_w." + c).alias(c) for c in values])


def insert_or_touch(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                    stamp: str = "ingested_at") -> DataFrame:
    """Insert unseen keys whole; for a stored key only refresh ``stamp``.

    The first values seen win: later restatements of a stored key change
    nothing but its stamp, which becomes the newest of the two, so replaying
    an old batch changes nothing. ``batch`` must hold one row per key, or its rows :func:`in_order`.
    """
    both = _union(target, batch)
    values = [c for c in target.columns if c not in keys and c != stamp]
    first = F.min_by(F.struct(*[F.col(c) for c in values]), F.col(_SIDE)).alias("_v")
    touched = F.max(F.col(stamp)).alias("_s")
    out = both.groupBy(*keys).agg(first, touched)
    return out.select(*[F.col(c) if c in keys else (F.col("_s") if c == stamp else F.col("_v." + c)).alias(c)
                        for c in target.columns])


def match_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Semi or anti join on keys with NULL equal to NULL."""
    r = right.select(*[F.col(k).alias("_r_" + k) for k in keys])
    cond = [left[k].eqNullSafe(r["_r_" + k]) for k in keys]
    return left.join(r, cond, how)


def merge_in_order(target: DataFrame, batches: DataFrame, number: str, rule: dict[str, list[str]]) -> DataFrame:
    """Merge several batches at once, with the result of merging one after the other by ``number``.

    ``rule`` holds ``keys`` and either ``version`` (see :func:`upsert_latest`) or ``stamp``
    (see :func:`insert_or_touch`). Columns that only one side has are NULL on the other.
    """
    batches = batches.withColumnRenamed(number, _SIDE)
    empty = target.limit(0).unionByName(batches.drop(_SIDE).limit(0), allowMissingColumns=True)
    target, batches = target.unionByName(empty, allowMissingColumns=True), batches.unionByName(empty, allowMissingColumns=True)
    merged = (upsert_latest(target, batches, rule["keys"], rule["version"]) if "version" in rule
              else insert_or_touch(target, batches, rule["keys"], rule["stamp"][0]))
    return merged.select(*target.columns)
