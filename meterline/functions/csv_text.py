"""Splitting CSV text held in a string column into records and fields, on the JVM.

The format: comma separated; a field in double quotes may hold commas and line feeds, and
``""`` inside it is one quote; a record ends at a line feed outside quotes; the final line
feed is optional.  A quote after a field's first character is text, and so is what follows
a closing quote.  Records are found with one regular expression whose matches must cover the
whole text; only an unclosed quote leaves characters over, which makes the text malformed.
A blank line is a record with one empty field.  The quoted-field pattern is written as runs of
non-quote characters separated by doubled quotes, with possessive quantifiers, so a long
field or an unclosed quote is scanned once, without backtracking or deep recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"([^,\n]*+)'
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,\n]*+|(?!")[^,\n]*+)'
RECORD = r"(" + FIELD + r"(?:," + FIELD + r")*+)\n"
FIELD_WITH_COMMA = r"(" + FIELD + r"),"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _terminated(text: Column) -> Column:
    return F.when((text == "") | text.endswith("\n"), text).otherwise(F.concat(text, F.lit("\n")))


def raw_records(text: str | Column) -> Column:
    """The records of the text, still quoted, blank lines included (``array<string>``)."""
    return F.regexp_extract_all(_terminated(_col(text)), F.lit(RECORD), 1)


def covers_text(text: str | Column, records: Column) -> Column:
    """True when the records, each with its line feed, make up the whole text."""
    covered = F.aggregate(records, F.lit(0).cast("long"), lambda acc, r: acc + F.length(r) + 1)
    return covered == F.length(_terminated(_col(text)))


def unquote(field: Column) -> Column:
    return F.when(
        field.startswith('"'),
        F.concat(
            F.replace(F.regexp_extract(field, QUOTED, 1), F.lit('""'), F.lit('"')), F.regexp_extract(field, QUOTED, 2)
        ),
    ).otherwise(field)


def split_fields(record: Column) -> Column:
    """The unquoted field values of one record (``array<string>``); empty fields are ''."""
    return F.transform(F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(FIELD_WITH_COMMA), 1), unquote)


def parsed_records(records: Column) -> Column:
    """Records split into fields (``array<array<string>>``); the first is the header."""
    return F.transform(records, split_fields)


def rows_match_header(parsed: Column) -> Column:
    """True when every data record has as many fields as the header."""
    header_size = F.size(F.element_at(parsed, 1))
    return F.forall(F.filter(parsed, lambda r, i: i > 0), lambda r: F.size(r) == header_size)


def data_records(parsed: Column) -> Column:
    return F.filter(parsed, lambda r, i: i > 0)


def header(parsed: Column) -> Column:
    return F.when(F.size(parsed) > 0, F.element_at(parsed, 1))
