"""Checking and typing JSON-array documents held in a string column, on the JVM.

Spark's JSON readers are lenient with whole documents: they wrap a lone object into an
array, stop after the first value and ignore what follows, and turn values of the wrong
kind into nulls.  A file that must be exactly one JSON array of objects is checked here
with Spark's VARIANT type instead:

* the body is parsed inside ``[ body , ["mark"] ]`` as an array of arrays of VARIANT values,
  where the mark is the body's own digest, which no body can hold.  This only yields two
  arrays, the second being ``["mark"]``, when the body is one complete JSON array with nothing
  after it (cut-off text, several top-level values, a lone object and empty bodies all fail).
  Every element is a VARIANT of its own, so the size limit of that type applies to one object
  and never to a whole file;
* ``schema_of_variant`` then tells the JSON kind of each value exactly (``BIGINT`` for an
  integer, ``DECIMAL``/``DOUBLE`` for other numbers, ``STRING``, ``OBJECT<..>``, ``ARRAY<..>``,
  ``VOID`` for null), which is what declared-field checks need.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Spark's JSON parser takes single quotes and NaN unless told not to; JSON has neither.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

# What VARIANT reports for a null, or for a JSON number: integer, decimal or double.
NULL_OR_NUMBER = r"^(VOID|BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))$"
NULL_OR_OBJECT = r"^(VOID$|OBJECT<)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let a key come twice in a JSON object, its last value counting, instead of failing the file.

    Spark reads this setting when a DataFrame runs, so it must hold until then.
    """
    spark.conf.set(REPEATED_KEYS, "true")


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """The same for actions inside a ``with`` block; the caller's setting comes back afterwards."""
    before = spark.conf.get(REPEATED_KEYS)
    allow_repeated_keys(spark)
    try:
        yield
    finally:
        spark.conf.set(REPEATED_KEYS, before)


def end_mark(body: str | Column) -> Column:
    return F.md5(_col(body))


def wrapped_document(body: str | Column) -> Column:
    """The body and its end mark, parsed as ``array<array<variant>>``."""
    text = F.concat(F.lit("["), _col(body), F.lit(',["'), end_mark(body), F.lit('"]]'))
    return F.from_json(text, "array<array<variant>>", STRICT)


def array_elements(wrapped: Column, mark: Column) -> Column:
    """The elements of the body's single top-level JSON array as ``array<variant>``, or null
    when the body is not exactly one JSON array."""
    end = F.try_variant_get(F.try_element_at(F.try_element_at(wrapped, F.lit(2)), F.lit(1)), "$", "string")
    return F.when((F.size(wrapped) == 2) & (end == mark), F.try_element_at(wrapped, F.lit(1)))


def kind(value: Column) -> Column:
    """The JSON kind of a VARIANT value; null for an absent key, 'VOID' for JSON null."""
    return F.schema_of_variant(value)


def field_kind(element: Column, path: str) -> Column:
    """The kind of the value at ``path``; an absent one counts as null."""
    return F.coalesce(kind(F.variant_get(element, path, "variant")), F.lit("VOID"))


def is_object(element: Column) -> Column:
    return kind(element).startswith("OBJECT<")


def adjustment_fields_ok(element: Column) -> Column:
    """True when an object's declared fields hold the declared kinds or are absent/null:
    trip_id integer, amount number, reason string, meta {src string, seq integer},
    tags array of strings.  Each kind is looked up once, as that is most of the work."""
    return (
        field_kind(element, "$.trip_id").isin("VOID", "BIGINT")
        & field_kind(element, "$.amount").rlike(NULL_OR_NUMBER)
        & field_kind(element, "$.reason").isin("VOID", "STRING")
        & field_kind(element, "$.meta").rlike(NULL_OR_OBJECT)
        & field_kind(element, "$.meta.src").isin("VOID", "STRING")
        & field_kind(element, "$.meta.seq").isin("VOID", "BIGINT")
        & field_kind(element, "$.tags").isin("VOID", "ARRAY<STRING>", "ARRAY<VOID>")
    )


def all_objects(elements: Column) -> Column:
    return F.forall(elements, is_object)


def all_adjustments(objects: Column) -> Column:
    """True when every one of these objects has well-kinded adjustment fields."""
    return F.forall(objects, adjustment_fields_ok)
