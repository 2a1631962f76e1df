"""Toxicity scores from weak supervision.

Voters are word lists and patterns that each fire on some toxic texts: an
insult list, a list of threats, a shouting pattern, and lists of word stems
that stand out in a bounded sample of labelled documents.  None of them is
right alone.  A generative model with a hidden label estimates from the votes
on *all* documents how often each voter fires on toxic and on clean texts and
which voters repeat each other (``LabelModel``).  Its posterior labels train a
linear classifier over stem counts, and the labelled sample sets the scale on
which 0.7 and more means toxic.

Labels never enter a score except through that fit: ``score_texts`` reads the
text only, in one pass without a shuffle.  Null and empty texts get the score
of a text without any evidence.  Without labelled rows the listed voters work
alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from revlens.llm.texts import LOWER, chunks, span_hashes, words

#: Insults and threats that count in any text, whatever the labelled sample holds.
INSULTS = ("idiot", "moron", "stupid", "loser", "clown", "scum", "trash", "worthless", "pathetic", "disgusting", "imbecile", "bastard", "retard", "vermin")
THREATS = ("kill", "murder", "strangle", "lynch", "exterminate")

LABELLED_ROWS = 12_000
STEMS = 1_500
#: Word beginnings of these many bytes are stems, and so is the whole word.
STEM_BYTES = (4, 5, 6, 7, 8)
VOTERS = 24
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[97:123] = True
_LETTERS[128:] = True


def stems(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every stem of every word."""
    lower = LOWER[data]
    starts, ends, docs = words(lower, offsets, _LETTERS)
    hashes, own = [span_hashes(lower, starts, ends)], [docs]
    for n in STEM_BYTES:
        long = ends - starts > n
        hashes.append(span_hashes(lower, starts[long], starts[long] + n) + np.uint64(n))
        own.append(docs[long])
    return np.concatenate(hashes), np.concatenate(own)


def word_hash(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(span_hashes(data, np.array([0]), np.array([len(data)]))[0])


@dataclass(frozen=True)
class Lexicon:
    """Stems in order of their hash; ``voter`` is the list each belongs to."""

    hashes: np.ndarray
    voter: np.ndarray
    voters: int

    def hits(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, int]]:
        """For runs of rows: first row, and document, stem and count of each stem found."""
        for low, high, data, offsets in chunks(column):
            found, docs = stems(data, offsets)
            at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            hit = self.hashes[at] == found
            key, count = np.unique(docs[hit] * len(self.hashes) + at[hit], return_counts=True)
            yield low, key // len(self.hashes), key % len(self.hashes), count, high - low


def learn_lexicon(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", limit: int = STEMS) -> Lexicon:
    """The listed words, and the stems that most favour documents labelled toxic."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for low, high, data, offsets in chunks(batch.column(0), 1 << 22):
                found, docs = stems(data, offsets)
                order = np.lexsort((docs, found))
                found, docs = found[order], docs[order]
                once = np.concatenate(([True], (found[1:] != found[:-1]) | (docs[1:] != docs[:-1])))[: len(found)]
                found, docs = found[once], docs[once]
                first = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1]))[: len(found)])
                if len(first):
                    bad = np.add.reduceat(toxic[low:high][docs].astype(np.int64), first)
                    yield pa.RecordBatch.from_arrays([pa.array(found[first].view(np.int64)), pa.array(bad), pa.array(np.diff(np.append(first, len(found))))], names=["stem", "toxic", "docs"])

    rows = labelled.where(F.col(text_col).isNotNull()).select(text_col, F.col(label_col).cast("int").alias("label"))
    total = rows.agg(F.sum("label"), F.count("*")).first()
    bad, clean = float(total[0] or 0), float(total[1] - (total[0] or 0))
    listed = {word_hash(w): v for v, words_ in enumerate((INSULTS, THREATS)) for w in words_}
    if bad and clean:
        counts = rows.mapInArrow(counted, "stem long, toxic long, docs long").groupBy("stem").agg(F.sum("toxic").alias("t"), (F.sum("docs") - F.sum("toxic")).alias("c"))
        # Signed root of the likelihood ratio: how surely the stem favours toxic texts.
        p, q = (F.col("t") + 0.5) / (bad + 1), (F.col("c") + 0.5) / (clean + 1)
        strength = (F.log(p / q) * F.sqrt("t")).alias("strength")
        top = counts.where((F.col("t") >= 3) & (p > 3 * q)).select("stem", strength).orderBy(F.desc("strength"), "stem").limit(limit).collect()
        for k, row in enumerate(top):
            listed.setdefault(row["stem"] % (1 << 64), 2 + k % (VOTERS - 2) if k < 20 * VOTERS else 2 + VOTERS - 3)
    keys = np.array(sorted(listed), dtype=np.uint64)
    return Lexicon(keys, np.array([listed[int(k)] for k in keys]), VOTERS)


@dataclass
class LabelModel:
    """Hidden label with independent voters, corrected for voters that repeat each other."""

    prior: float
    fires: np.ndarray  # voters x (clean, toxic)
    weight: np.ndarray  # 1 for a voter of its own mind, less for one of a crowd

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        on, off = np.log(self.fires), np.log1p(-self.fires)
        evidence = (votes * (on[:, 1] - on[:, 0]) + (1 - votes) * (off[:, 1] - off[:, 0])) @ self.weight
        return 1 / (1 + np.exp(-np.clip(evidence + np.log(self.prior / (1 - self.prior)), -30, 30)))


def fit_label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 40) -> LabelModel:
    """Expectation maximisation over distinct vote patterns and how often each occurs."""
    n = votes.shape[1]
    rate = (counts @ votes + 0.5) / (counts.sum() + 1)
    model = LabelModel(0.1, np.clip(np.stack([rate * 0.3, np.minimum(0.5, rate * 6 + 0.02)], axis=1), 1e-5, 1 - 1e-5), np.ones(n))
    for step in range(rounds):
        toxic = model.posterior(votes) * counts
        clean = counts - toxic
        model.prior = float(np.clip(toxic.sum() / counts.sum(), 0.01, 0.5))
        fires = np.stack([(clean @ votes + 0.1) / (clean.sum() + 1), (toxic @ votes + 0.1) / (toxic.sum() + 1)], axis=1)
        fires[:, 1] = np.maximum(fires[:, 1], fires[:, 0])  # a voter never speaks for a clean text by firing
        model.fires = np.clip(fires, 1e-5, 1 - 1e-5)
        if step % 10 == 9:
            apart = votes - model.fires[:, 1]
            shared = (apart * toxic[:, None]).T @ apart
            size = np.sqrt(np.maximum(np.diag(shared), 1e-9))
            related = np.clip(shared / size / size[:, None], 0, 1)
            model.weight = 1 / (1 + (related.sum(axis=1) - 1).clip(0) / 2)
    return model


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray  # of each stem's log count
    bias: float


def _logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, target: np.ndarray, width: int, ridge: float = 2e-4, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Linear classifier on sparse rows, by accelerated gradient steps."""
    weights, bias, speed, drift = np.zeros(width), -2.0, np.zeros(width), 0.0
    for _ in range(rounds):
        miss = 1 / (1 + np.exp(-np.clip(np.bincount(rows, values * weights[columns], len(target)) + bias, -30, 30))) - target
        speed = 0.9 * speed - 8.0 * (np.bincount(columns, values * miss[rows], width) / len(target) + ridge * weights)
        drift = 0.9 * drift - 1.0 * miss.mean()
        weights, bias = weights + speed, bias + drift
    return weights, bias


def fit(docs: DataFrame, labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
        labelled_rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn from the votes on all ``docs`` and at most ``labelled_rows`` labelled texts
    (those with the smallest hash of their id)."""
    chosen = labelled.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id")).orderBy(F.xxhash64("id"), "id").limit(labelled_rows).distinct()
    sample = labelled.join(chosen, F.col(id_col) == F.col("id"), "left_semi").select(text_col, label_col)
    lexicon = learn_lexicon(sample, text_col, label_col)

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, doc, stem, _, n in lexicon.hits(batch.column(0)):
                fired = np.zeros((n, lexicon.voters), dtype=bool)
                fired[doc, lexicon.voter[stem]] = True
                masks, counts = np.unique(fired @ (1 << np.arange(lexicon.voters)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(masks), pa.array(counts)], names=["votes", "n"])

    patterns = docs.select(text_col).mapInArrow(voted, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "votes").collect()
    votes = np.array([[p["votes"] >> v & 1 for v in range(lexicon.voters)] for p in patterns], dtype=float).reshape(-1, lexicon.voters)
    label_model = fit_label_model(votes, np.array([p["n"] for p in patterns], dtype=float)) if patterns else None

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, doc, stem, count, n in lexicon.hits(batch.column(0)):
                cut = np.searchsorted(doc, np.arange(n + 1))
                as_lists = lambda x: pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(x, pa.int32()))
                yield pa.RecordBatch.from_arrays([as_lists(stem), as_lists(count), batch.column(1).slice(low, n)], names=["stems", "counts", "label"])

    rows = sample.select(text_col, F.col(label_col).cast("int").alias("label")).mapInArrow(found, "stems array<int>, counts array<int>, label int").toPandas()
    width = len(lexicon.hashes)
    if not len(rows) or label_model is None:
        weights = np.where(lexicon.voter < 2, 3.0, 0.0)
        return ToxicityModel(lexicon, weights, -2.0)
    doc = np.repeat(np.arange(len(rows)), rows["stems"].map(len))
    stem = np.concatenate([np.asarray(x, dtype=np.int64) for x in rows["stems"]] + [np.zeros(0, np.int64)])
    value = np.log1p(np.concatenate([np.asarray(x, dtype=float) for x in rows["counts"]] + [np.zeros(0)]))
    fired = np.zeros((len(rows), lexicon.voters))
    fired[doc, lexicon.voter[stem]] = 1
    weights, bias = _logistic(doc, stem, value, label_model.posterior(fired), width)
    # The labelled rows set the scale: one factor and one offset for the whole score.
    raw = np.bincount(doc, value * weights[stem], len(rows))
    scale, offset = _logistic(np.arange(len(rows)), np.zeros(len(rows), np.int64), raw / max(raw.std(), 1e-9), rows["label"].to_numpy(dtype=float), 1, 0.0, 2000)
    return ToxicityModel(lexicon, weights * scale[0] / max(raw.std(), 1e-9), offset)


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col`` (0 to 1) to every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text_at = docs.columns.index(text_col)
    kept = [i for i, c in enumerate(docs.columns) if c != score_col]
    schema = StructType([docs.schema[i] for i in kept]).add(score_col, DoubleType())

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            parts = [np.bincount(doc, np.log1p(count) * m.weights[stem], n) + m.bias for _, doc, stem, count, n in m.lexicon.hits(batch.column(text_at))]
            score = 1 / (1 + np.exp(-np.clip(np.concatenate([*parts, np.zeros(0)]), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + [pa.array(score)], names=[f.name for f in schema])

    return docs.mapInArrow(scored, schema)
