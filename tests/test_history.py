"""Versions of pull requests and the profile of landed fields.

All PRs and API responses are made up for the test; some bodies are
deliberately no JSON."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from revlens.operators.profile import json_fields


def day(n):
    return dt.datetime(2025, 1, n)


def stamp(n):
    return f"2025-01-{n:02}T00:00:00Z"


def listed(updated, **fields):
    return {"id": 1, "number": 1, "title": "PR 1", "state": "open", "created_at": stamp(1), "updated_at": stamp(updated)} | fields


def page(path, run, body, kind="pulls"):
    return (path, kind, "acme", "api", None, run, day(9), body)


def test_fields_of_a_text():
    assert json_fields('{"a": [1, 2.5, {"B": null}], "b": true, "b": "x"}') == {
        ("$", "object"): 1, ("$.a", "array"): 1, ("$.a[]", "number"): 2, ("$.a[]", "object"): 1,
        ("$.a[].B", "null"): 1, ("$.b", "string"): 1}
    for body in (None, "", " ", "{truncated", "NaN", "[1,]", "'a'", "01", "[" * 200_000):
        assert json_fields(body) == {("$", "invalid"): 1}, body
    assert json_fields("9" * 5_000) == {("$", "number"): 1}
    assert json_fields('{"\\ud800": false}').total() == 2
