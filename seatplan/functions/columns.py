"""Column expressions shared by the reports. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as the export reader splits it: space, tab, LF, VT, FF, CR.
# U+00A0 (no-break space) is deliberately not whitespace.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"

# A strict integer field: optional sign and ASCII digits, nothing else.
STRICT_INT = r"^[+-]?[0-9]+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: str | Column) -> Column:
    """Text to 32-bit integer; null unless the whole text is an optional sign
    and ASCII digits within range. Blanks, padding and junk give null."""
    c = col(c)
    return F.when(c.rlike(STRICT_INT), c.try_cast("int"))


WS = r"[ \t\n\x0B\f\r]"
NOT_WS = r"[^ \t\n\x0B\f\r]"


def token(c: str | Column, i: int) -> Column:
    """The i-th (0-based, i < 2) token of a text split at runs of whitespace.
    A leading blank yields an empty first token; a missing token is null or
    empty, which every caller treats alike.

    A pattern extraction is used rather than a split: its pattern is compiled
    once per task, where a whitespace split would compile it for every row.
    """
    if i == 0:
        return F.regexp_extract(col(c), f"^({NOT_WS}*)", 1)
    if i == 1:
        return F.regexp_extract(col(c), f"^{NOT_WS}*{WS}+({NOT_WS}*)", 1)
    raise ValueError("only the first two tokens are supported")


def year_of(semester: str | Column = "semester") -> Column:
    """Year of a semester label: its second whitespace token as an integer."""
    return strict_int(token(semester, 1))


def hall_of(location: str | Column = "location") -> Column:
    """Hall of a location: its first whitespace token ('' after a leading blank)."""
    return token(location, 0)


def term_of(semester: str | Column = "semester") -> Column:
    """Term of a semester label: its first whitespace token, byte for byte."""
    return token(semester, 0)


def ratio_pct(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * numerator / denominator as a double; null when the denominator is 0."""
    n = col(numerator).cast("double")
    d = col(denominator).cast("double")
    return F.try_divide(n, d) * F.lit(100.0)


def pair_label(
    from_key: Column, to_key: Column
) -> Column:
    """'<from> - <to>', the name of a year pair in the reports."""
    return F.concat(from_key, F.lit(" - "), to_key)


def entity_year_key(entity: str | Column | None, year: str | Column, sep: str) -> Column:
    """'<entity><sep><year>' or just '<year>' when there is no entity."""
    y = col(year).cast("string")
    if entity is None:
        return y
    return F.concat(col(entity), F.lit(sep), y)


def utf8_prefix(c: str | Column, nbytes: int = 2) -> Column:
    """The first bytes of a text's UTF-8 form. Comparing prefixes as binary
    preserves the byte order of the full texts, so the prefix can bucket an
    ordered scan without breaking its order."""
    return F.substring(F.encode(col(c), "UTF-8"), 1, nbytes)
