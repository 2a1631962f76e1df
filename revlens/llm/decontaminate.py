"""Benchmark items in documents, also with other numbers, names and units.

Texts are turned into templates: numbers, names (words that the text has
capitalised inside a sentence) and units after a number become typed
placeholders, one for each value however many words it has.  Windows of
template words are looked up in a hash table of the benchmark's windows.
Matching windows on one line of alignment, or on lines nearby, form a passage,
and the passage counts only if its slots are filled consistently: wherever the
item repeats a value, the document repeats one value too.

The benchmark's windows reach the tasks in blocks of ``BLOCK_WINDOWS`` at most,
so a benchmark of any size is compared whole; the documents are read once for
each block and never shuffled.

Windows are also looked up word for word.  Where few words are literal, as in
arithmetic, only that counts: such a window matches if its values are equal.

Null and empty texts match nothing.  An item of fewer words than a window is
matched as a whole, and an item without words never.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import chunks, lower_latin, mix, span_hashes, text_bytes, words

WINDOW = 8
#: A passage is a leak from this many words on, or from this share of its item.
LEAK_WORDS, LEAK_SHARE = 13, 0.7
#: Words of a window that are no placeholders, at least.
LITERAL_WORDS = 5
CONSISTENT = 0.9
#: Words by which a changed value moves the rest of its item, at most.
SHIFT = 4
BLOCK_WINDOWS = 2_000_000
UNITS = ("mm", "cm", "m", "km", "g", "kg", "mg", "l", "ml", "s", "ms", "min", "h", "hours", "minutes", "seconds", "days", "weeks", "years", "meters", "metres", "miles", "feet",
         "inches", "pounds", "ounces", "dollars", "euros", "cents", "percent", "degrees", "liters", "litres", "grams", "kilograms", "kilometers", "watts", "volts")

_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (11, 12, 13))
_WORD = np.zeros(256, dtype=bool)
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[10, 33, 46, 58, 63]] = True  # line feed, exclamation mark, full stop, colon, question mark


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    starts, ends, _ = words(data, np.array([0, len(data)]), _WORD)
    return np.sort(span_hashes(data, starts, ends))


_UNIT_HASHES = _unit_hashes()


@dataclass(frozen=True)
class Template:
    """Texts as symbols: hashes of words, and placeholders that each stand for one or more words."""

    symbols: np.ndarray
    values: np.ndarray  # what the text has there
    slots: np.ndarray  # whether that is a number, name or unit
    docs: np.ndarray
    word: np.ndarray  # of each symbol the first word; one more than there are symbols


def _names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray, docs: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Capitalised words inside a sentence, and at its start those that the same text
    has inside a sentence too, at least as often as in lower case."""
    first, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    capital = (first >= 65) & (first < 91) & (second >= 97) & (second < 123) & (ends - starts > 1)
    name = capital & ~opens
    opening = np.flatnonzero(capital & opens)
    own = values + docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)  # a word of one text
    inside, often = np.unique(own[name], return_counts=True)
    if len(inside) and len(opening):
        at = np.minimum(np.searchsorted(inside, own[opening]), len(inside) - 1)
        both = inside[at] == own[opening]
        opening, often = opening[both], often[at[both]]
        lower = np.sort(own[(first >= 97) & (first < 123)])
        uncapitalised = np.searchsorted(lower, own[opening], side="right") - np.searchsorted(lower, own[opening])
        name[opening[often >= uncapitalised]] = True
    return name


def _folded(symbols: np.ndarray, values: np.ndarray, slots: np.ndarray, docs: np.ndarray, close: np.ndarray) -> Template:
    """Numbers and names of several words ("1,200", "Mary Ann") as one placeholder each."""
    more = np.zeros(len(symbols), dtype=bool)
    more[1:] = close[1:] & (symbols[1:] == symbols[:-1]) & ((symbols[1:] == _NUMBER) | (symbols[1:] == _NAME)) & (docs[1:] == docs[:-1])
    word = np.flatnonzero(~more)
    own, later = values[word], np.flatnonzero(more)
    into = np.searchsorted(word, later, side="right") - 1
    np.add.at(own, into, values[later] * (2 * (later - word[into]) + 1).astype(np.uint64))
    return Template(symbols[word], own, slots[word], docs[word], np.append(word, len(symbols)))


def template(data: np.ndarray, offsets: np.ndarray) -> tuple[Template, Template, Template]:
    """The template comes three times: with names as placeholders, with names as they
    are, since a text whose capitals were changed shows its names in the wrong places,
    and without placeholders."""
    starts, ends, docs = words(data, offsets, _WORD)
    if not len(starts):
        none = np.zeros(0, np.uint64)
        return (Template(none, none, none.astype(bool), docs, np.zeros(1, np.int64)),) * 3
    lower = lower_latin(data)
    values = span_hashes(lower, starts, ends)
    stops = np.concatenate(([0], np.cumsum(_STOP[data])))
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = (stops[starts[1:]] > stops[ends[:-1]]) | (docs[1:] != docs[:-1])
    number = (data[starts] >= 48) & (data[starts] < 58)
    name = _names(data, starts, ends, values, docs, opens)
    unit = np.zeros(len(starts), dtype=bool)
    unit[1:] = number[:-1] & (docs[1:] == docs[:-1]) & np.isin(values[1:], _UNIT_HASHES)
    plain = values.copy()
    plain[number], plain[unit] = _NUMBER, _UNIT
    close = np.zeros(len(starts), dtype=bool)  # one character after the word before, on the same line
    close[1:] = (starts[1:] - ends[:-1] == 1) & (data[ends[:-1]] != 10)
    slots = number | name | unit
    return (_folded(np.where(name & ~unit, _NAME, plain), values, slots, docs, close), _folded(plain, values, slots, docs, close),
            Template(values, values, slots, docs, np.arange(len(values) + 1)))


def windows(symbols: np.ndarray, docs: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first symbol of every window inside one text that is not mostly placeholders."""
    n = len(symbols) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total, literal = np.zeros(n, np.uint64), np.zeros(n, np.int64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + symbols[k : k + n]
        literal += symbols[k : k + n] > 13
    at = np.flatnonzero((docs[:n] == docs[size - 1 :]) & (literal >= min(size, LITERAL_WORDS)))
    return mix(total[at]), at


@dataclass(frozen=True)
class Items:
    """A block of benchmark items: their templates, and their windows in order of hash."""

    ids: np.ndarray
    templates: tuple[Template, ...]
    first: np.ndarray  # of each item's words; one more than there are items
    # By template and window size (the usual one, and those of shorter items):
    hashes: dict[tuple[int, int], np.ndarray]
    places: dict[tuple[int, int], np.ndarray]


def index_items(ids: list, texts: list[str | None]) -> Items:
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    templates = template(data, offsets)
    hashes, places = {}, {}
    for kind, own in enumerate(templates):
        count = np.bincount(own.docs, minlength=len(ids))
        for size in sorted({min(int(n), WINDOW) for n in np.unique(count) if n}):
            found, at = windows(own.symbols, own.docs, size)
            wanted = (count[own.docs[at]] == size) | (size == WINDOW)
            order = np.argsort(found[wanted], kind="stable")
            if len(order):
                hashes[kind, size], places[kind, size] = found[wanted][order], at[wanted][order]
    return Items(np.array(ids), templates, np.searchsorted(templates[2].docs, np.arange(len(ids) + 1)), hashes, places)


def _passage(hits: np.ndarray, templates: tuple[Template, ...], items: Items, low: int, high: int) -> tuple[int, int, int, float, bool] | None:
    """What the windows of one item (words ``low`` to ``high``) cover together, if that is a leak:
    first word, words, windows, slot consistency and whether word for word."""
    covered, own, pairs = [], [], []
    for kind in np.unique(hits[0]):
        here, there = templates[kind], items.templates[kind]
        _, at, place, size = hits[:4, hits[0] == kind]
        steps = np.arange(size.max())
        inside = steps < size[:, None]
        symbols = np.unique(np.stack([(at[:, None] + steps)[inside], (place[:, None] + steps)[inside]]), axis=1)
        for side, source, found in ((covered, here, symbols[0]), (own, there, symbols[1])):
            side.extend(np.arange(a, b) for a, b in zip(source.word[found], source.word[found + 1]))
        slots = symbols[:, here.slots[symbols[0]]]
        pairs.append(np.stack([there.values[slots[1]], here.values[slots[0]]], axis=1))
    covered, own, distinct = np.unique(np.concatenate(covered)), np.unique(np.concatenate(own)), np.unique(np.concatenate(pairs), axis=0)
    # Words that the item repeats count as often as the document has them.
    shared, total = min(len(covered), len(own)), high - low
    if shared < min(LEAK_WORDS, total) and shared < LEAK_SHARE * total:
        return None
    consistent = len(np.unique(distinct[:, 0])) / len(distinct) if len(distinct) else 1.0
    if consistent < CONSISTENT:
        return None
    return int(covered[0]), len(covered), len(np.unique(hits[4])), consistent, bool((distinct[:, 0] == distinct[:, 1]).all())


def passages(data: np.ndarray, offsets: np.ndarray, items: Items) -> Iterator[tuple[int, int, int, int, int, float, bool]]:
    """Document, item, first word, words, shared windows, slot consistency and whether word for word."""
    templates = template(data, offsets)
    doc_first = np.searchsorted(templates[2].docs, np.arange(len(offsets)))
    found = []
    for (kind, size), known in items.hashes.items():
        hashes, at = windows(templates[kind].symbols, templates[kind].docs, size)
        low = np.searchsorted(known, hashes)
        hit = known[np.minimum(low, len(known) - 1)] == hashes
        low, at = low[hit], at[hit]
        many = np.searchsorted(known, known[low], side="right") - low
        place = np.repeat(low - np.concatenate(([0], np.cumsum(many)[:-1])), many) + np.arange(many.sum()) if len(low) else low
        at, place = np.repeat(at, many), items.places[kind, size][place]
        found.append(np.stack([np.full(len(at), kind), at, place, np.full(len(at), size), templates[kind].word[at], items.templates[kind].word[place]]))
    if not found or not sum(x.shape[1] for x in found):
        return
    hits = np.concatenate(found, axis=1)
    item = np.searchsorted(items.first, hits[5], side="right") - 1
    doc, line = templates[2].docs[hits[4]], hits[4] - hits[5]
    order = np.lexsort((hits[4], line, item, doc))
    hits, item, doc, line = hits[:, order], item[order], doc[order], line[order]
    # A value of more or fewer words moves what follows to a line nearby; a second copy of the item is further away.
    total = np.diff(items.first)[item]
    other = np.concatenate(([True], (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])))
    moved = np.diff(line, prepend=line[0])
    cuts = np.append(np.flatnonzero(other | (moved > np.minimum(SHIFT, total - 1))), len(line))
    for a, b in zip(cuts[:-1], cuts[1:]):
        low, high = items.first[item[a]], items.first[item[a] + 1]
        leaks = [_passage(hits[:, a:b], templates, items, low, high)]
        if leaks == [None] and line[a] != line[b - 1]:
            parts = np.split(hits[:, a:b], np.flatnonzero(np.diff(line[a:b])) + 1, axis=1)
            leaks = [_passage(part, templates, items, low, high) for part in parts]
        for first, *rest in filter(None, leaks):
            yield int(doc[a]), int(item[a]), int(first - doc_first[doc[a]]), *rest


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each leaked passage: document, item, ``first_word``, ``n_words``,
    ``n_windows``, ``consistency`` of the slots and ``verbatim``."""
    spark = docs.sparkSession
    item_kind, doc_kind = benchmark.schema[item_col].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()
    ddl = f"`{id_col}` {doc_kind}, `{item_col}` {item_kind}, first_word long, n_words long, n_windows long, consistency double, verbatim boolean"

    def against(items: Items) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)

        def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low, _, data, offsets in chunks(batch.column(1)):
                    rows = list(passages(data, offsets, shared.value))
                    if rows:
                        doc, item, *rest = zip(*rows)
                        ids = batch.column(0).take(pa.array([low + d for d in doc]))
                        yield pa.RecordBatch.from_arrays([ids, pa.array(shared.value.ids[list(item)].tolist(), kinds[1]), *(pa.array(x, k) for x, k in zip(rest, kinds[2:]))], names=names)

        return docs.select(id_col, text_col).mapInArrow(matched, ddl)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(spark.createDataFrame([], ddl).schema)
    names, kinds = arrow.names, arrow.types
    parts, ids, texts, size = [], [], [], 0
    for row in benchmark.select(item_col, item_text_col).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "") // 2 + 1  # no text has more words than that
        if size >= BLOCK_WINDOWS:
            parts.append(against(index_items(ids, texts)))
            ids, texts, size = [], [], 0
    if ids or not parts:
        parts.append(against(index_items(ids, texts)))
    return reduce(DataFrame.unionAll, parts)
