"""Column expressions shared by the operators.

Each function takes and returns ``pyspark.sql.Column`` objects built only from
Spark's built-in functions, so they stay inside whole-stage code generation.
"""

from revlens.functions.calendar import (
    calendar_columns,
    date_key,
    date_key_in_calendar,
    iso_week_label,
    merge_week_label,
    week_start,
)
from revlens.functions.globs import glob_to_regex
from revlens.functions.measures import (
    hours_between,
    mean_half_up,
    ratio_half_up,
    seconds_between,
    stored_hours,
)
from revlens.functions.text import body_length, repo_full_name, split_repo_name, synthetic_repo_id
from revlens.functions.time import parse_api_time, parse_iso_time

__all__ = [
    "body_length",
    "calendar_columns",
    "date_key",
    "date_key_in_calendar",
    "glob_to_regex",
    "hours_between",
    "iso_week_label",
    "mean_half_up",
    "merge_week_label",
    "parse_api_time",
    "parse_iso_time",
    "ratio_half_up",
    "repo_full_name",
    "seconds_between",
    "split_repo_name",
    "stored_hours",
    "synthetic_repo_id",
    "week_start",
]
