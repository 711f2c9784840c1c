"""Pro-rata allocation of a per-group amount over the group's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType


def allocate_pro_rata(df: DataFrame, pool: DataFrame, keys: Sequence[str], weight: str,
                      amount: str, out: str) -> DataFrame:
    """Spread ``pool.amount`` over the rows of ``df`` sharing ``keys`` by ``weight``.

    Each row gets ``z(amount) * weight / total`` where ``total`` is the sum of
    ``weight`` over its group; 0 when that total is 0 or NULL. ``df`` is
    expected to be already aggregated (for example one row per product and
    day). Group totals by date are bounded by the calendar and broadcast; for
    other keys Spark picks the join from their size.
    """
    totals = df.groupBy(*keys).agg(F.sum(weight).alias("_total"))
    pooled = pool.groupBy(*keys).agg(F.sum(amount).alias("_pool"))
    side = totals.join(pooled, list(keys), "left")
    by_date = [df.schema[k].dataType for k in keys] == [DateType()]
    joined = df.join(F.broadcast(side) if by_date else side, list(keys), "left")
    total = F.col("_total").cast("double")
    share = F.when(F.coalesce(total, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
        F.coalesce(F.col("_pool").cast("double"), F.lit(0.0)) * F.col(weight).cast("double") / total)
    return joined.withColumn(out, share).drop("_total", "_pool")
