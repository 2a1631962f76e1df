"""Which fields the landed API responses have, of which types, and since when.

A changed API shows here before it breaks a load: a field that stops
appearing, turns null or changes its type gets a row of its own.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _no_number(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


def json_fields(body: str | None) -> Counter[tuple[str, str]]:
    """How often each field of a JSON text occurs with each type.

    ``$`` is the whole text, ``.key`` a member and ``[]`` an element.  What is
    not valid JSON is one ``$`` of type ``invalid``.
    """
    try:
        left = [("$", json.loads(body or "", parse_int=float, parse_constant=_no_number))]
    except (ValueError, RecursionError):
        return Counter({("$", "invalid"): 1})
    found: Counter[tuple[str, str]] = Counter()
    while left:
        field, value = left.pop()
        found[field, _TYPES[type(value)]] += 1
        if isinstance(value, dict):
            left.extend((f"{field}.{key}", member) for key, member in value.items())
        elif isinstance(value, list):
            left.extend((f"{field}[]", element) for element in value)
    return found


def landed_field_profile(pages: DataFrame) -> DataFrame:
    """Per kind of page, field and type: occurrences, pages, first and last run."""

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences, holders = Counter(), Counter()
            for kind, run, body in zip(*(column.to_pylist() for column in batch.columns)):
                for (field, json_type), n in json_fields(body).items():
                    # Half of a surrogate pair is valid in JSON, but no text.
                    key = (kind, run, field.encode("utf-8", "replace").decode(), json_type)
                    occurrences[key] += n
                    holders[key] += 1
            columns = list(zip(*occurrences)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.string()) for c in columns), pa.array(occurrences.values(), pa.int64()), pa.array(holders.values(), pa.int64())],
                names=["kind", "run_id", "field", "json_type", "occurrences", "pages"],
            )

    found = pages.select("kind", "run_id", "body").mapInArrow(
        profiled, "kind string, run_id string, field string, json_type string, occurrences long, pages long"
    )
    return found.groupBy("kind", "field", "json_type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("pages").alias("pages"),
        F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"),
    )
