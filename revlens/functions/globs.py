"""Test-file globs as regular expressions, built as column expressions.

A glob without ``/`` matches the base name (after the last ``/``); a glob with
``/`` matches the whole path from the start.  ``*`` matches any characters
except ``/``, ``?`` one such character, and ``**/`` zero or more whole
folders.  Matching is case-sensitive.  The translation runs inside Spark, so a
pattern table never passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.util import as_col

# Placeholders for the two double-star forms while single stars are rewritten.
_ANY_FOLDERS = "\u0001"
_ANY_TEXT = "\u0002"


def glob_to_regex(pattern: Column | str) -> Column:
    """Translate a glob column into an anchored Java regular expression."""
    p = as_col(pattern)
    escaped = F.regexp_replace(p, r"([\\.+^$|(){}\[\]])", r"\\$1")
    body = F.replace(escaped, F.lit("**/"), F.lit(_ANY_FOLDERS))
    body = F.replace(body, F.lit("**"), F.lit(_ANY_TEXT))
    body = F.replace(body, F.lit("*"), F.lit("[^/]*"))
    body = F.replace(body, F.lit("?"), F.lit("[^/]"))
    body = F.replace(body, F.lit(_ANY_FOLDERS), F.lit("(?:[^/]*/)*"))
    body = F.replace(body, F.lit(_ANY_TEXT), F.lit(".*"))
    prefix = F.when(F.contains(p, F.lit("/")), F.lit("^")).otherwise(F.lit("(^|/)"))
    return F.concat(prefix, body, F.lit("$"))
