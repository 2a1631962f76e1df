"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import zlib

import pytest
from pyspark.sql import functions as F

from revlens.functions import (
    calendar_columns,
    date_key,
    glob_to_regex,
    iso_week_label,
    mean_half_up,
    merge_week_label,
    parse_api_time,
    parse_iso_time,
    ratio_half_up,
    stored_hours,
    synthetic_repo_id,
    week_start,
)
from revlens.operators.dimensions import build_dim_date


def one(spark, col, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "text, ok",
    [
        ("2024-03-01T10:00:00Z", True),
        ("2024-02-29T23:59:59Z", True),
        ("2024-02-30T10:00:00Z", False),
        ("2024-03-01T10:00:00.417Z", False),
        ("2024-03-01T10:00:00+02:00", False),
        ("2024-03-01T10:00:00+0200", False),
        ("2024-03-01 10:00:00Z", False),
        ("2024-03-01T10:00:00", False),
        ("2024-3-1T10:00:00Z", False),
        (" 2024-03-01T10:00:00Z", False),
        ("not-a-date", False),
        ("", False),
        (None, False),
    ],
)
def test_strict_api_time(spark, text, ok):
    got = one(spark, parse_api_time("v"), text)
    assert (got is not None) == ok


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-07-01T00:00:00Z", dt.datetime(2025, 7, 1, 0, 0)),
        ("2025-07-01 02:00:00+02:00", dt.datetime(2025, 7, 1, 0, 0)),
        ("2025-07-01T00:00:00.5", dt.datetime(2025, 7, 1, 0, 0, 0, 500000)),
        ("2025-07-01T03:00:00+0300", dt.datetime(2025, 7, 1, 0, 0)),
        ("2025-07-01", None),
        ("2024-02-30T10:00:00Z", None),
        ("junk", None),
    ],
)
def test_lenient_iso_time(spark, text, expected):
    assert one(spark, parse_iso_time("v"), text) == expected


def test_week_labels(spark):
    df = spark.createDataFrame(
        [("2024-12-30T10:00:00Z",), ("2021-01-03T00:00:00Z",), ("2024-01-02T00:00:00Z",)], "v string"
    )
    ts = parse_api_time("v")
    rows = df.select(merge_week_label(ts), iso_week_label(ts), week_start(ts), date_key(ts)).collect()
    assert [tuple(r) for r in rows] == [
        ("2024-W01", "2025-W01", dt.date(2024, 12, 30), 20241230),
        ("2021-W53", "2020-W53", dt.date(2020, 12, 28), 20210103),
        ("2024-W01", "2024-W01", dt.date(2024, 1, 1), 20240102),
    ]


@pytest.mark.parametrize("seconds", [0, 17, 18, 36 * 5 + 18, 432018, 3600 * 120 + 18, 7, 35])
def test_stored_hours_round_half_up(spark, seconds):
    start = dt.datetime(2024, 1, 1)
    end = start + dt.timedelta(seconds=seconds)
    got = spark.createDataFrame([(start, end)], "a timestamp, b timestamp").select(
        stored_hours("a", "b").alias("h")
    ).first()["h"]
    hundredths = (seconds * 100 * 2 + 3600) // (3600 * 2)
    assert float(got) == pytest.approx(hundredths / 100)


def test_exact_means_and_ratios(spark):
    rows = spark.createDataFrame(
        [("0.05", 2, 1, 3), ("12.00", 2, 2, 3), ("0.02", 3, 0, 0), ("342.01", 5, 1, 8)],
        "total string, n long, num long, den long",
    ).select(
        mean_half_up(F.col("total").cast("decimal(20,2)"), F.col("n"), 2, 2).alias("m2"),
        mean_half_up(F.col("total").cast("decimal(20,2)"), F.col("n"), 2, 1).alias("m1"),
        ratio_half_up(F.col("num"), F.col("den"), 4).alias("r"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (0.03, 0.0, 0.3333), (6.0, 6.0, 0.6667), (0.01, 0.0, None), (68.4, 68.4, 0.125),
    ]


@pytest.mark.parametrize("name", ["acme/api", "acme/web", "Ünïcode/repo", "a/b/c", ""])
def test_synthetic_repo_id_matches_zlib(spark, name):
    assert one(spark, synthetic_repo_id("v"), name) == zlib.crc32(name.encode()) & 0x7FFFFFFF


@pytest.mark.parametrize(
    "pattern, path, hit",
    [
        ("test_*.py", "test_a.py", True),
        ("test_*.py", "src/test_a.py", True),
        ("test_*.py", "srctest_a.py", False),
        ("*_test.py", "src/b_test.py", True),
        ("tests/**/*.py", "tests/unit/c.py", True),
        ("tests/**/*.py", "tests/c.py", True),
        ("tests/**/*.py", "src/tests/c.py", False),
        ("**/*.spec.ts", "y.spec.ts", True),
        ("**/*.spec.ts", "a/b/y.spec.ts", True),
        ("*_test.go", "pkg/x_test.go", True),
        ("test_*.py", "Test_x.py", False),
        ("a.b+?.c", "a.b+x.c", True),
        ("a.b+?.c", "aXb+x.c", False),
    ],
)
def test_globs(spark, pattern, path, hit):
    df = spark.createDataFrame([(pattern, path)], "p string, path string")
    got = df.select(glob_to_regex("p").alias("r"), "path").select(F.expr("path rlike r")).first()[0]
    assert got == hit


def test_calendar(spark):
    cal = build_dim_date(spark)
    assert cal.count() == 4018
    row = cal.where("date_key = 20210103").first()
    assert (row["year"], row["quarter"], row["month"], row["week_of_year"], row["day_of_week"],
            row["is_weekend"]) == (2021, 1, 1, 53, 7, True)
    assert row["day_name"] == "Sunday   " and row["month_name"] == "January  "
    names = spark.range(1).select(*calendar_columns(F.lit(dt.date(2024, 9, 4)), pad_names=False)).first()
    assert names["month_name"] == "September" and names["day_name"] == "Wednesday"
