"""One row per key, chosen by an ordering, as a hash aggregation.

``max_by`` over a struct keeps the whole winning row while letting
Spark aggregate partially before the shuffle, so a hot key costs one row per
map partition instead of a sort of all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   values: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row whose ``order`` struct is greatest.

    NULL keys group together (NULL equals NULL). Ties on ``order`` are
    broken arbitrarily, so callers pass a unique ordering.
    """
    values = [c for c in (values if values is not None else df.columns) if c not in keys]
    winner = F.max_by(F.struct(*values), F.struct(*order)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col("_w." + c).alias(c) for c in values])
