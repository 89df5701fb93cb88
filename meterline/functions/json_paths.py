"""Which keys and kinds of values JSON documents hold, at any depth."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

INTEGER, DECIMAL = object(), object()  # stand for numbers, whose value doesn't matter here
KINDS = {type(None): "null", bool: "boolean", str: "string", list: "array", dict: "object"}


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(parse_int=lambda _: INTEGER, parse_float=lambda _: DECIMAL, parse_constant=_refuse)


def count_paths(body: str | None) -> Counter:
    """How often each (path, kind) occurs inside the objects of a JSON array of objects.

    A path is the keys that lead to a value, joined by dots, with ``[]`` for the elements of an
    array.  Of a key repeated in one object only the last value counts.  Anything but one
    array of objects, and what is nested too deeply for Python's parser, counts nothing.
    """
    counts: Counter = Counter()
    try:
        records = _DECODER.decode(body or "")
    except (ValueError, RecursionError):
        return counts
    if not isinstance(records, list) or not all(isinstance(record, dict) for record in records):
        return counts
    open_ = [(None, record) for record in records]
    while open_:
        path, value = open_.pop()
        if isinstance(value, dict):
            inside = [(key if path is None else f"{path}.{key}", held) for key, held in value.items()]
        else:
            inside = [(f"{path}[]", held) for held in value]
        for found, held in inside:
            kind = "integer" if held is INTEGER else "decimal" if held is DECIMAL else KINDS[type(held)]
            counts[found, kind] += 1
            if kind in ("array", "object"):
                open_.append((found, held))
    return counts


def path_counts(documents: DataFrame, body: str, keep: list[str]) -> DataFrame:
    """One row per document, ``path`` and ``kind``: the columns ``keep`` and ``value_count``; see :func:`count_paths`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, paths, kinds, numbers = [], [], [], []
            for row, text in enumerate(batch.column(len(keep)).to_pylist()):
                for (path, kind), number in count_paths(text).items():
                    rows.append(row)
                    paths.append(path.encode("utf-8", "replace").decode())  # half a surrogate pair is no text
                    kinds.append(kind)
                    numbers.append(number)
            kept = [batch.column(i).take(pa.array(rows, pa.int64())) for i in range(len(keep))]
            counted = [pa.array(paths, pa.string()), pa.array(kinds, pa.string()), pa.array(numbers, pa.int64())]
            yield pa.RecordBatch.from_arrays([*kept, *counted], names=[*keep, "path", "kind", "value_count"])

    types = ", ".join(f"{name} {documents.schema[name].dataType.simpleString()}" for name in keep)
    return documents.select(*keep, body).mapInArrow(run, f"{types}, path string, kind string, value_count bigint")
