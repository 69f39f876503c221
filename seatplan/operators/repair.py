"""Reading lost schedule lines anew.

The reports split lines at every comma and so lose those with a quoted comma,
padded numbers, a semester written year first or a trailing note. Here such
lines, and only such, are read with quotes and blanks in mind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatplan.functions.columns import strict_int
from seatplan.operators.cleaning import MAX_FIELDS

# A field and the comma after it; a quoted field ends at the first quote that a comma follows.
FIELD = r'("(?s:.*?)"|[^,]*),'
BLANK = r"[ \t\n\x0B\f\r\xA0]"
FIELDS = ["class_nbr", "catalog", "title", "semester", "dept", "location", "days", "time_slot", "instructor",
          "enrolled", "capacity"]
REPAIRED_COLUMNS = ["file_name", "line_no", *FIELDS[:3], "term", "year", *FIELDS[4:]]


def is_lost() -> Column:
    """True for parsed lines that no report on students and seats per year can use."""
    return (F.col("n_fields") != MAX_FIELDS) | F.col("year").isNull() | F.col("enrolled").isNull() | F.col("capacity").isNull()


def _unquoted(field: Column) -> Column:
    quoted = (F.length(field) > 1) & field.startswith('"') & field.endswith('"')
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def _stripped(text: Column) -> Column:
    return F.regexp_replace(text, rf"^{BLANK}+|{BLANK}+\z", "")


def reread_lines(parsed_with_value: DataFrame) -> DataFrame:
    """Every lost line with its fields as read anew, and ``repaired``.

    ``term`` and ``year`` replace the semester, in whatever order it has them.
    A line is repaired if it now has eleven fields, a term, a year, and whole
    numbers of students and seats; fields after the eleventh are dropped.
    """
    lost = parsed_with_value.filter(is_lost()).select("file_name", "line_no", "value")
    fields = F.regexp_extract_all(F.concat("value", F.lit(",")), F.lit(FIELD), F.lit(1))
    # One-row generators keep the optimizer from reading a line again for each of its fields.
    texts = lost.select("*", F.inline(F.array(F.struct(fields.alias("_f")))))
    named = texts.select("file_name", "line_no", "value", F.inline(F.array(F.struct(
        *[_stripped(_unquoted(F.get("_f", F.lit(i)))).alias(name) for i, name in enumerate(FIELDS)]))))
    tokens = F.split("semester", f"{BLANK}+")
    is_year = lambda token: token.rlike(r"^[0-9]{4}\z")
    years, others = F.filter(tokens, is_year), F.filter(tokens, lambda t: ~is_year(t) & (t != ""))
    typed = named.withColumns({
        "year": F.when(F.size(years) == 1, F.get(years, F.lit(0)).cast("int")),
        "term": F.lower(F.get(others, F.lit(0))),
        "enrolled": strict_int("enrolled"), "capacity": strict_int("capacity")})
    whole = F.lit(True)
    for name in ("term", "year", "enrolled", "capacity"):
        whole = whole & F.col(name).isNotNull()
    return typed.select(*REPAIRED_COLUMNS, "value", whole.alias("repaired"))
