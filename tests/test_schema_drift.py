"""Paths and kinds of JSON values, on made-up documents and against a recursive count."""

from __future__ import annotations

import json

import pytest
from meterline.functions.json_paths import count_paths


def test_paths_of_made_up_documents():
    body = """ [{"a": 1, "a": 2.0, "b.c": [1e3, [null], {"d": true}], "": {"x": "t"}}, {},
                {"a": 123456789012345678901234567890, "b": {"c": -0.5}, "e": []}]\n"""
    assert count_paths(body) == {
        ("a", "decimal"): 1, ("a", "integer"): 1, ("b.c", "array"): 1, ("b.c[]", "decimal"): 1, ("b.c[]", "array"): 1,
        ("b.c[][]", "null"): 1, ("b.c[]", "object"): 1, ("b.c[].d", "boolean"): 1, ("", "object"): 1, (".x", "string"): 1,
        ("b", "object"): 1, ("b.c", "decimal"): 1, ("e", "array"): 1,
    }
    assert count_paths('[{"n": ' + "9" * 5000 + "}]") == {("n", "integer"): 1}
    for bad in (None, "", "[]", "{}", "[1]", '[{"a": NaN}]', "[{'a': 1}]", '[{"a": 1}] x', '[{"a": 1}', "[" * 100_000):
        assert not count_paths(bad)


def paths(value, path):
    """Every (path, kind) at or below a value, as Python's own parser gives it."""
    kind = {type(None): "null", bool: "boolean", str: "string", list: "array", dict: "object", int: "integer", float: "decimal"}
    yield path, kind[type(value)]
    if isinstance(value, list):
        for held in value:
            yield from paths(held, f"{path}[]")
    elif isinstance(value, dict):
        for key, held in value.items():
            yield from paths(held, f"{path}.{key}")


def refused(constant):
    raise ValueError(constant)
