"""Cleaning code columns, strict text-to-number conversion and file suffixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Remove surrounding white space."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with text that is empty after trimming turned into null."""
    trimmed = trim_space(c)
    return F.when(trimmed != "", trimmed)


def normalize_code(c: str | Column, case: str = "upper") -> Column:
    """A code trimmed and case-folded; null when null or blank, so ' cmt' and 'CMT' are one."""
    folded = F.upper if case == "upper" else F.lower
    return folded(blank_to_null(c))


def strict_integer(c: str | Column, type_name: str = "bigint") -> Column:
    """Trimmed decimal digits with an optional sign, as ``type_name``; null if blank, not such
    text, or out of the type's range."""
    value = blank_to_null(c)
    return F.when(value.rlike(INTEGER_TEXT), value.try_cast(type_name))


def strict_double(c: str | Column) -> Column:
    """A trimmed decimal number (sign, fraction and exponent optional) as double, else null."""
    value = blank_to_null(c)
    return F.when(value.rlike(DECIMAL_TEXT), value.try_cast("double"))


def converted_or_blank(raw: str | Column, converted: Column) -> Column:
    """True when the raw text is null or blank, or it converted."""
    return blank_to_null(raw).isNull() | converted.isNotNull()


def file_suffix(name: str | Column) -> Column:
    """The part of a file name from its last dot; null when there is no dot, or only a leading one."""
    suffix = F.regexp_extract(_col(name), r"^.+(\.[^.]*)$", 1)
    return F.when(suffix != "", suffix)


def suffix_format(name: str | Column) -> Column:
    """'json' or 'csv' by the lower-cased last suffix of a file name, else null."""
    suffix = F.lower(file_suffix(name))
    return F.when(suffix == ".json", F.lit("json")).when(suffix == ".csv", F.lit("csv"))
