"""Language identification by word-first backoff.

A known word adds its log frequency in each language.  A word the model has
never seen is scored by its longest character n-grams that the model knows,
falling back to shorter ones.

``fit`` learns from about ``DOCS_PER_LANGUAGE`` labelled documents of each
language (whole texts, chosen by a hash of their id) and keeps all their words,
so the model stays a few megabytes whatever the corpus size.  ``identify`` reads every document in one pass
without a shuffle.

Null texts and texts without a letter get ``und`` with score 0.  An unlabelled
corpus gives an empty model, and then every text gets ``und``.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 600
LONGEST_GRAM = 5
CACHED_WORDS = 400_000
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Words and n-grams with the row of ``evidence`` that holds their log
    frequency in each language; the last row is for words that tell nothing."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    evidence: np.ndarray

    def rows_of(self, word: str) -> list[int]:
        """The word's own row, or those of its longest known n-grams."""
        if word in self.words:
            return [self.words[word]]
        edged = f" {word} "
        for n in range(LONGEST_GRAM, 0, -1):
            if hits := [self.grams[g] for i in range(len(edged) - n + 1) if (g := edged[i : i + n]) in self.grams]:
                return hits
        return [-1]


def _log_frequencies(counts: dict[str, Counter], languages: list[str]) -> tuple[list[str], np.ndarray]:
    listed = sorted(set().union(*counts.values()))
    keys = {k: i for i, k in enumerate(listed)}
    table = np.full((len(keys), len(languages)), 0.5)
    for j, language in enumerate(languages):
        own = counts[language]
        table[[keys[k] for k in own], j] += list(own.values())
    return listed, np.log(table / table.sum(axis=0)).astype(np.float32)


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn word and n-gram frequencies from a bounded sample of labelled rows."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("language"), F.col(text_col).alias("text")).where("language is not null and text is not null")
    sizes = rows.groupBy("language").agg(F.count("*").alias("docs"))  # one row for each language of the model
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 32)) / (1 << 32)
    texts = rows.join(F.broadcast(sizes), "language").where(place * F.col("docs") < docs_per_language)
    found = texts.select("language", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("word")).groupBy("language", "word").count()
    words: dict[str, Counter] = defaultdict(Counter)
    grams = [defaultdict(Counter) for _ in range(LONGEST_GRAM)]
    for language, word, count in found.toPandas().itertuples(index=False):
        words[language][word] = count
        edged = f" {word} "
        for n in range(LONGEST_GRAM, 0, -1):
            own = grams[LONGEST_GRAM - n][language]
            for i in range(len(edged) - n + 1):
                own[edged[i : i + n]] += count
    languages = sorted(words)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((1, 0), np.float32))
    listed, evidence = _log_frequencies(words, languages)
    known_grams, parts = [], [evidence]
    for counts in grams:
        own, evidence = _log_frequencies(counts, languages)
        known_grams += own
        parts.append(evidence)
    gram_rows = {g: len(listed) + i for i, g in enumerate(known_grams) if g != " "}
    return LanguageModel(languages, {w: i for i, w in enumerate(listed)}, gram_rows, np.concatenate([*parts, np.zeros((1, len(languages)), np.float32)]))


class WordScores(dict):
    """The row of ``table`` that holds a word's evidence for each language."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.table = np.zeros((1024, len(model.languages)), np.float32)

    def learn(self, words: list[str]) -> None:
        """Work out the evidence of those words that are new, all at once."""
        new = [w for w in set(words) if w not in self]
        if not new:
            return
        rows = [self.model.rows_of(w) for w in new]
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        found = np.add.reduceat(self.model.evidence[list(chain.from_iterable(rows))], np.cumsum(sizes) - sizes) / sizes[:, None]
        first, end = len(self), len(self) + len(new)
        if end > len(self.table):
            self.table = np.concatenate((self.table, np.zeros((end, self.table.shape[1]), np.float32)))
        self.table[first:end] = found - found.max(axis=1, keepdims=True)
        self.update(zip(new, range(first, end)))


def decide(text: str | None, scores: WordScores) -> tuple[str, float]:
    """Language and confidence; the evidence is tempered by the square root of
    the number of words, since words of one text are not independent."""
    words = _LETTERS.findall((text or "").lower())
    # Fractions and raised digits look like words to the pattern, but are no letters.
    if not scores.model.languages or not any(c.isalpha() for word in words for c in word):
        return UNDETERMINED, 0.0
    if len(scores) > CACHED_WORDS:
        scores.clear()
    scores.learn(words)
    rows = np.fromiter(map(scores.__getitem__, words), np.int64, len(words))
    total = scores.table[rows].sum(axis=0, dtype=np.float64) / len(words) ** 0.5
    chance = np.exp(total - total.max())
    best = int(chance.argmax())
    return scores.model.languages[best], float(chance[best] / chance.sum())


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    text_at = docs.columns.index(text_col)
    kept = [i for i, c in enumerate(docs.columns) if c not in ("lang_pred", "score")]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(shared.value)
        for batch in batches:
            found = [decide(t.as_py(), scores) for t in batch.column(text_at)]
            columns = [batch.column(i) for i in kept] + [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[batch.schema.names[i] for i in kept] + ["lang_pred", "score"])

    from pyspark.sql.types import DoubleType, StringType, StructType

    schema = StructType([docs.schema[i] for i in kept]).add("lang_pred", StringType()).add("score", DoubleType())
    return docs.mapInArrow(judged, schema)
