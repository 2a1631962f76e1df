"""URL filter: explicit rules first, then a classifier of the address itself.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained from a small labelled table of addresses.  Everything runs
as DataFrame expressions and Spark's own machine-learning transformers, so
pages are judged where they are read, without a shuffle and without Python.

A null address, or one without ``://``, has an empty host and path, fits no
rule and is judged on no evidence, which allows it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
FEATURES = 1 << 15
GRAMS = (3, 4, 5)

#: Words in addresses of unwanted and of ordinary sites; the labelled table is built from them.
UNWANTED = ("casino", "poker", "slots", "jackpot", "bets", "betting", "gamble", "pills", "viagra", "cialis", "pharma-deal", "porn", "xxx", "adult",
            "escort", "nude", "sex", "spam", "ads", "adserver", "tracker", "track", "clickbait", "popup", "free-money", "cheap", "payday-loan", "replica", "warez", "crack-keygen", "torrent", "malware")
ORDINARY = ("news", "library", "museum", "school", "garden", "weather", "science", "history", "music", "travel", "recipes", "docs", "forum", "wiki", "university",
            "research", "health", "sports", "books", "art", "journal", "city", "council", "archive", "teacher", "physics", "letters", "nature", "bridge", "theatre", "street", "mountain",
            "station", "island", "river", "winter", "kitchen", "table", "cable", "stable", "thistle", "thread", "northern", "brother", "anthem", "edition", "opinion", "painting")


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host, which stands for its subdomains too, and the start of a path: ``example.org/es/``."""

    verdict: str
    pattern: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fits(rule: Rule, host: Column, path: Column) -> Column:
    own, slash, start = rule.pattern.partition("/")
    return ((host == own) | host.endswith("." + own)) & path.startswith(slash + start)


def grams_of(host: Column, path: Column) -> Column:
    """Character n-grams of host and path with their edges marked."""
    letters = F.regexp_extract_all(F.concat(F.lit("^"), host, F.lower(path), F.lit("$")), F.lit("(?s)."), 0)
    found = []
    for n in GRAMS:
        starts = F.when(F.size(letters) >= n, F.sequence(F.lit(1), F.size(letters) - (n - 1))).otherwise(F.array().cast("array<int>"))
        found.append(F.transform(starts, lambda i: F.concat(*[F.element_at(letters, i + k) for k in range(n)])))
    return F.concat(*found)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small labelled table: every word as a host of its own, inside one, and in a path."""
    forms = ("http://{0}.com/", "https://www.{0}-one.net/en/12.html", "http://m.{0}.org/de/8", "https://site.example.com/{0}/3", "https://my-{0}.example.org/fr/401/")
    rows = [(form.format(word), float(bad)) for bad, listed in ((1, UNWANTED), (0, ORDINARY)) for word in listed for form in forms]
    return spark.createDataFrame(rows, "url string, label double")


def _features(df: DataFrame, url: Column) -> DataFrame:
    hashed = HashingTF(inputCol="__grams", outputCol="__features", numFeatures=FEATURES, binary=True)
    return hashed.transform(df.withColumn("__grams", grams_of(host_of(url), path_of(url)))).drop("__grams")


def fit(labelled: DataFrame, url_col: str = "url", label_col: str = "label") -> LogisticRegressionModel:
    """Train on a small table of addresses with label 1 for unwanted ones."""
    rows = _features(labelled.select(url_col, F.col(label_col).cast("double").alias("__label")), F.col(url_col))
    return LogisticRegression(featuresCol="__features", labelCol="__label", regParam=0.01, maxIter=60).fit(rows)


def judge(pages: DataFrame, rules: Sequence[Rule], model: LogisticRegressionModel, url_col: str = "url", threshold: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``unwanted`` (the classifier's chance) and ``verdict``.

    Of the rules that fit, the longest decides; without one, the classifier does."""
    url = F.col(url_col)
    added = ("host", "path", "rule", "unwanted", "verdict", "__features", "__raw", "__chance", "__guess")
    rows = _features(pages.drop(*(c for c in added if c != url_col)), url)
    scorer = model.copy()
    scorer.setRawPredictionCol("__raw").setProbabilityCol("__chance").setPredictionCol("__guess")
    rows = scorer.transform(rows).withColumns({"host": host_of(url), "path": path_of(url), "unwanted": vector_to_array("__chance")[1]})
    ordered = sorted(rules, key=lambda r: (-len(r.pattern), r.pattern))
    fitting = [_fits(r, F.col("host"), F.col("path")) for r in ordered]
    first = lambda values: F.coalesce(*[F.when(fits, F.lit(v)) for fits, v in zip(fitting, values)], F.lit(None).cast("string"))
    guess = F.when(F.col("unwanted") > threshold, BLOCK).otherwise(ALLOW)
    rows = rows.withColumns({"rule": first([r.pattern for r in ordered]), "verdict": F.coalesce(first([r.verdict for r in ordered]), guess)})
    return rows.drop("__features", "__raw", "__chance", "__guess")
