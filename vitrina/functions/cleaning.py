"""Whole-column cleaning of the untidy text that marketplace reports carry.

Every helper returns a Column built from built-in expressions, so cleaning
stays inside whole-stage code generation and never calls into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain finite decimal: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Accepted date texts: day.month.year with one- or two-digit day and month,
# and ISO year-month-day, optionally followed by 'T' and a time part.
DOTTED_DATE = r"^[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Loader text rules: fee labels are cut before this suffix, notes are capped.
DOCUMENT_SUFFIX = ", документ"
NOTE_LIMIT = 255


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_to_double(c) -> Column:
    """'12,5%', ' 12.5 % ', '12.50' -> 12.5; junk, 'inf', 'nan', '-', '' -> null."""
    text = F.trim(F.replace(F.replace(_col(c), F.lit("%"), F.lit("")), F.lit(","), F.lit(".")))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def decimal_comma(c, precision: int = 18, scale: int = 4) -> Column:
    """Decimal-comma or decimal-point text to a decimal; failures give null."""
    text = F.replace(F.trim(_col(c)), F.lit(","), F.lit("."))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(f"decimal({precision},{scale})"))


def dash_to_null(c) -> Column:
    """A lone '-' (after trimming) is a placeholder for 'no value'."""
    col = _col(c)
    return F.when(F.trim(col) != F.lit("-"), col)


def plain_number(c) -> Column:
    """Text that is a plain finite decimal number, as a double; else null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def parse_day(c) -> Column:
    """Dates written as d.M.yyyy or ISO yyyy-MM-dd[T...] to a date.

    Anything from 'T' on (time, fraction, 'Z', '+hh:mm') is cut off, not
    converted. Impossible dates such as 31.02.2026 give null.
    """
    text = F.trim(_col(c))
    iso = F.substring_index(text, "T", 1)
    return (F.when(text.rlike(DOTTED_DATE), F.try_to_date(text, "d.M.yyyy"))
             .when(iso.rlike(ISO_DATE), F.try_to_date(iso, "yyyy-MM-dd")))


def cut_document_suffix(c) -> Column:
    return F.substring_index(_col(c), DOCUMENT_SUFFIX, 1)


def strip_leading_apostrophes(c) -> Column:
    return F.regexp_replace(_col(c), r"^'+", "")


def cap_note(c, limit: int = NOTE_LIMIT) -> Column:
    """The first ``limit`` characters, counted in Unicode code points."""
    return F.substring(_col(c), 1, limit)


def is_empty(c, data_type: str) -> Column:
    """The loaders' notion of an empty value: null, '', 0 or false."""
    col = _col(c)
    if data_type == "string":
        return col.isNull() | (col == F.lit(""))
    if data_type == "boolean":
        return col.isNull() | ~col
    if data_type in ("tinyint", "smallint", "int", "bigint", "float", "double") or data_type.startswith("decimal"):
        return col.isNull() | (col == F.lit(0))
    return col.isNull()


def identity_digest(cols) -> Column:
    """A text digest of a row's content; null stays distinct from ''."""
    return F.sha2(F.to_json(F.struct(*[_col(c) for c in cols])), 256)
