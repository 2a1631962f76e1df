"""License notices in whole texts, found by an exact set-similarity join.

A text block is a run of as many words as the notice has, wherever it starts and
whatever lines it crosses.  It carries the notice when it holds at least
``threshold`` of the notice's distinct words, so words that are merely scattered
over a text never make a notice.  Words are put in one global order, rarest in the
corpus first.  Then three filters leave few blocks to compare in full:

* length: a text with fewer of a notice's words than required cannot carry it
  (a plain search for their letters spares most texts from being cut into words);
* prefix: a block that carries it holds one of the notice's rarest words,
  namely of the first ``words - required + 1``;
* position: all blocks around such a word lie in one run, which must hold
  enough of the notice's words itself.

Well-known phrases are also located exactly, wherever they stand.  All of it
is column expressions: documents are read twice (word counts, then the scan)
and never shuffled, so no group of equal lines meets in one task.

Null and empty texts have no words, places or labels and score 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What is not part of a word: ASCII characters other than digits and letters.
_OUTSIDE = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
BETWEEN_WORDS = f"[{_OUTSIDE}]++"
THRESHOLD = 0.9

#: Phrases that name a license by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices and their labels.
NOTICES = (
    ("this work is licensed under the gnu general public license version 3", "gpl"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("licensed under the gnu lesser general public license", "lgpl"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("this work is licensed under a creative commons attribution license", "cc-by"),
    ("copyright all rights reserved", "reserved"),
)


def _words(text: Column) -> Column:
    # Empty strings stand before a first and after a last separator.
    return F.array_remove(F.split(text, BETWEEN_WORDS, -1), "")


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def word_order(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, text_col: str = "text") -> list[str]:
    """The notices' words by how many documents hold them, rarest first."""
    vocabulary = sorted({w for text, _ in notices for w in text.split()})
    held = F.array_intersect(_strings(vocabulary), _words(F.lower(F.col(text_col))))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    known = {r["word"]: r["count"] for r in counts}
    return sorted(vocabulary, key=lambda w: (known.get(w, 0), w))


def notice_matches(text: Column, order: Sequence[str], notices: Sequence[tuple[str, str]] = NOTICES, threshold: float = THRESHOLD) -> Column:
    """For each notice that a block carries: an array of (label, best containment)."""
    rank = {w: i for i, w in enumerate(order)}
    ordered = [([order[i] for i in sorted({rank[w] for w in notice.split()})], len(notice.split()), label) for notice, label in notices]
    lower = F.lower(text)

    def required(own: Sequence[str]) -> int:
        return ceil(threshold * len(own) - 1e-9)

    def may_carry(own: Sequence[str]) -> Column:
        """Whether the letters of enough words stand anywhere; the rarest ones are looked for first."""
        has = [F.contains(lower, F.lit(w)) for w in own]
        return F.when(reduce(or_, has[: len(own) - required(own) + 1]), reduce(add, (h.cast("int") for h in has)) >= required(own)).otherwise(False)

    def found(whole: Column) -> Column:
        words, hits = whole["words"], []
        for own, length, label in ordered:
            need = required(own)
            prefix = _strings(own[: len(own) - need + 1])

            def shared(start: Column, size: Column) -> Column:
                return F.size(F.array_intersect(_strings(own), F.slice(words, start, size)))

            def first_start(place: Column) -> Column:
                return F.greatest(place - (length - 1), F.lit(1))

            def best_around(place: Column) -> Column:
                return F.array_max(F.transform(F.sequence(first_start(place), place), lambda start: shared(start, F.lit(length))))

            rare = F.filter(F.sequence(F.lit(1), F.size(words)), lambda place: F.array_contains(prefix, F.element_at(words, place)))
            # All blocks that hold the place lie in one run: where that has too few of the words, none is cut.
            near = F.filter(rare, lambda place: shared(first_start(place), place - first_start(place) + length) >= need)
            best = F.array_max(F.transform(near, best_around))
            whole_has = F.size(F.array_intersect(_strings(own), whole["held"])) >= need
            # The condition guards the search, so that few texts are searched at all.
            best = F.when(whole_has, best)
            hits.append(F.transform(F.filter(F.array(best), lambda n: n >= need), lambda n: F.struct(F.lit(label).alias("label"), (n / len(own)).alias("share"))))
        return F.flatten(F.array(*hits))

    # The text's words stand in an array of one, so that they are extracted once and not for every notice.
    wholes = F.transform(F.array(_words(lower)), lambda words: F.struct(words.alias("words"), F.array_intersect(_strings(order), words).alias("held")))
    none = F.array().cast("array<struct<label:string,share:double>>")
    return F.when(reduce(or_, (may_carry(own) for own, _, _ in ordered), F.lit(False)), F.flatten(F.transform(wholes, found))).otherwise(none)


def _count_words(text: Column) -> Column:
    return F.size(_words(text)).cast("long")


def scan(docs: DataFrame, order: Sequence[str], notices: Sequence[tuple[str, str]] = NOTICES,
         phrases: Mapping[str, str] = PHRASES, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Add ``n_words``, the phrases' places (``n_base``, ``first_word``, ``last_word``,
    ``base_labels``), all ``labels`` and ``score``, the best containment."""
    added = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.drop(*(c for c in added if c != text_col)).withColumn("__n", _count_words(text))
    counts, firsts, lasts, names = [], [], [], []
    for i, (phrase, label) in enumerate(phrases.items()):
        own = phrase.split()
        # What precedes the first word is looked at only where its letters stand.
        pattern = f"(?i){own[0]}(?<![^{_OUTSIDE}]{own[0]})" + "".join(BETWEEN_WORDS + w for w in own[1:]) + f"(?![^{_OUTSIDE}])"
        # The pieces around the places: what precedes the first and follows the last gives their word numbers.
        rows = rows.withColumn(f"__p{i}", F.when(text.rlike(pattern), F.split(text, pattern, -1)))
        pieces = F.col(f"__p{i}")
        counts.append(F.when(pieces.isNotNull(), F.size(pieces) - 1).otherwise(0).cast("long"))
        firsts.append(F.when(pieces.isNotNull(), _count_words(F.element_at(pieces, 1))))
        lasts.append(F.when(pieces.isNotNull(), F.col("__n") - _count_words(F.element_at(pieces, -1)) - len(own)))
        names.append(F.when(pieces.isNotNull(), F.lit(label)))
    rows = rows.withColumns({
        "__base": F.array_compact(F.array(*names)), "__matches": notice_matches(text, order, notices, threshold),
        "__count": sum(counts[1:], counts[0]), "__first": F.least(*firsts, F.lit(None).cast("long")), "__last": F.greatest(*lasts, F.lit(None).cast("long")),
    })
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    shares = F.transform("__matches", lambda m: m["share"])
    best = F.when(F.col("__count") > 0, 1.0).otherwise(F.coalesce(F.array_max(shares), F.lit(0.0)))
    rows = rows.withColumns({
        "n_words": F.col("__n"), "n_base": F.col("__count"), "first_word": F.col("__first"), "last_word": F.col("__last"),
        "base_labels": joined(F.col("__base")), "labels": joined(F.concat("__base", F.transform("__matches", lambda m: m["label"]))), "score": best,
    })
    return rows.drop("__n", "__base", "__matches", "__count", "__first", "__last", *(f"__p{i}" for i in range(len(phrases))))
