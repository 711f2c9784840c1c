"""Cell-level expressions for sheet exports.

Every function here returns a Spark ``Column`` built from built-in
functions only, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space trimmed from both ends of a cell: the Unicode White_Space
# characters (tab to carriage return, space, NEL, no-break space, ogham space
# mark, en quad to hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space, ideographic space) plus the byte-order
# mark that spreadsheets sometimes leave behind.
EDGE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trim Unicode white space at both ends; empty text becomes NULL.

    Most cells start and end with a visible ASCII character, which is cheaper to see than to trim.
    """
    text = col_of(c).cast("string")
    last = F.substring(text, -1, 1)
    visible = (text >= "!") & (text < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(visible, text).otherwise(F.nullif(F.btrim(text, F.lit(EDGE_SPACE_CHARS)), F.lit("")))


def clean_cells(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Apply :func:`clean_text` to the named columns, keeping their names."""
    return df.withColumns({c: clean_text(c) for c in cols})


def all_null(cols: Iterable[str | Column]) -> Column:
    """True when every given cell is NULL (a wholly blank sheet row)."""
    return F.coalesce(*[col_of(c) for c in cols]).isNull()


def is_signed_integer_text(c: str | Column) -> Column:
    """Optional sign followed by digits, nothing else."""
    return col_of(c).rlike(r"^[+-]?[0-9]+$")


def is_minus_integer_text(c: str | Column) -> Column:
    """Optional minus followed by digits, nothing else."""
    return col_of(c).rlike(r"^-?[0-9]+$")


def is_digits_text(c: str | Column) -> Column:
    return col_of(c).rlike(r"^[0-9]+$")


def integer_or_null(c: str | Column, check=is_signed_integer_text) -> Column:
    """Cast text to bigint when ``check`` accepts it; anything else is NULL.

    Out-of-range digit strings also give NULL (``try_cast``).
    """
    c = col_of(c)
    return F.when(check(c), c.try_cast("bigint"))


# Polish letters folded in column names, given as the source letters and
# their ASCII replacements in the same order.
_PL_FROM = "ąćęłńóśżź"
_PL_TO = "acelnoszz"
_PL_TABLE = str.maketrans(_PL_FROM, _PL_TO)


def canonical_name(header: str | None) -> str:
    """Safe snake-case column name for a sheet header.

    Trim and lower-case, fold Polish letters, turn runs of white space, ``-``
    or ``/`` into ``_``, delete anything outside ``[a-z0-9_]``, collapse
    repeated underscores, prefix ``col_`` before a leading digit and use
    ``col_unnamed`` for an empty result.
    """
    s = (header or "").strip().lower().translate(_PL_TABLE)
    s = re.sub(r"[\s\-/]+", "_", s)
    s = re.sub(r"[^a-z0-9_]", "", s)
    s = re.sub(r"_+", "_", s)
    if not s:
        return "col_unnamed"
    if s[0].isdigit():
        return "col_" + s
    return s


def canonical_names(headers: Sequence[str | None]) -> list[str]:
    """Canonical names for a whole header; colliding names are an error."""
    names = [canonical_name(h) for h in headers]
    seen: dict[str, str | None] = {}
    for raw, name in zip(headers, names):
        if name in seen:
            raise ValueError(
                f"headers {seen[name]!r} and {raw!r} both map to column {name!r}"
            )
        seen[name] = raw
    return names


def column_letter_index(letters: str) -> int:
    """0-based index of a spreadsheet column letter such as ``A`` or ``AH``."""
    n = 0
    for ch in letters.upper():
        if not "A" <= ch <= "Z":
            raise ValueError(f"not a column letter: {letters!r}")
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def select_by_letters(df: DataFrame, mapping: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Pick columns by spreadsheet letter and name them; header text is ignored.

    Letters count over the columns not listed in ``keep``; the ``keep``
    columns (such as export metadata) are passed through after them.
    """
    cols = [c for c in df.columns if c not in keep]
    picked = []
    for letter, name in mapping.items():
        idx = column_letter_index(letter)
        if idx >= len(cols):
            raise ValueError(f"export has no column {letter} (only {len(cols)} columns)")
        picked.append(F.col(f"`{cols[idx]}`").cast("string").alias(name))
    return df.select(*picked, *[F.col(f"`{k}`") for k in keep if k in df.columns])
