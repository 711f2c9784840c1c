"""Row fingerprints used to recognise re-exported ledger rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from profitlane.functions.cells import col_of


def row_fingerprint(cols: Sequence[str | Column], sep: str = "|") -> Column:
    """Lower-case hex MD5 of the fields joined by ``sep``, NULL written as empty.

    Every field is coalesced first: ``concat_ws`` alone skips NULLs, which
    would shift the remaining fields.
    """
    return F.md5(F.concat_ws(sep, *[F.coalesce(col_of(c).cast("string"), F.lit("")) for c in cols]))
