"""Packing by power-of-two decomposition.

Every document's tokens are cut into pieces whose lengths are powers of two:
as many full sequences as fit, then one piece for each one bit of what is
left.  Each piece is a sequence of its own, so no sequence crosses documents
and none needs padding; a training job batches sequences of equal length.

The work is one pass over the documents without a shuffle, so neither a hot
source nor a very long document gathers rows in one task.  Tokenizers split
text at white space first, so words are encoded once per Python worker and looked
up afterwards; the ids are those of encoding the whole text.

Null texts count as empty: their only token is the end token.  Repeated rows
are packed again, with sequence ids of their own.
"""

from __future__ import annotations

import json
import os
import re
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_ID = 1
MAX_TOKENS = 2048
#: Entries a worker keeps of words and their ids before it starts afresh.
CACHED_WORDS = 400_000
#: ASCII marks that never share a token with the letters before them.
_MARKS = "".join(set(string.punctuation) - {"'", "_"})
#: Whether a word has only small Latin letters, which no normaliser changes.
_PLAIN = re.compile("[a-zß-öø-ÿ]+").fullmatch
#: Stands for the end of a word while its letters are merged.
_END = "\0"


def piece_lengths(tokens: int, longest: int = MAX_TOKENS) -> list[int]:
    """Powers of two, longest first, that add up to ``tokens``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(longest.bit_length() - 1, -1, -1) if rest >> b & 1]


def letter_merges(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """The tokenizer's merges alone, for words of ``_PLAIN`` letters that each end with ``_END``.

    Only byte-level vocabularies that mark the ends of words and number their
    tokens in the order of merging can be read this way; others give None."""
    model = json.loads(tokenizer.to_str())["model"]
    vocabulary, merges = model["vocab"], ["".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in model.get("merges", ())]
    first = len(vocabulary) - len(merges)
    if model.get("end_of_word_suffix") != "</w>" or [vocabulary.get(m) for m in merges] != list(range(first, len(vocabulary))):
        return None
    # Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)).difference(printable)))}
    ranks = {bytes(map(byte.__getitem__, t.removesuffix("</w>"))) + _END.encode() * t.endswith("</w>"): i for t, i in vocabulary.items()}
    return tiktoken.Encoding("letters", pat_str=f"[^{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={}) if len(ranks) == len(vocabulary) else None


class WordIds(dict):
    """Little-endian 32-bit ids of words, encoded when first asked for."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        # Plain small letters pass normalising and splitting unchanged, so the merges alone can encode them.
        self.letters = letter_merges(self.tokenizer)
        if self.letters:
            self.last = np.array([t.endswith("</w>") for t, _ in sorted(self.tokenizer.get_vocab(False).items(), key=lambda entry: entry[1])])
        self[""] = b""

    def learn(self, texts: list[list[str]]) -> None:
        if len(self) > CACHED_WORDS:
            self.clear()
            self[""] = b""
        new = set(filterfalse(self.__contains__, chain.from_iterable(texts)))
        plain = list(filter(_PLAIN, new)) if self.letters else []
        # Letters followed by ASCII marks are tokens apart, and plain capitals count as small letters.
        heads = {}
        for word in new.difference(plain):
            letters = word.rstrip(_MARKS)
            if letters.isalpha() and not (letters == word and (not letters.isascii() or letters.islower())):
                heads[word] = letters.lower() if letters.isascii() else letters
        marks = {word[len(letters) :] for word, letters in heads.items()}
        missing = new.difference(heads, plain).union(heads.values(), marks).difference(self, plain)
        if self.letters:
            more = list(filter(_PLAIN, missing))
            missing.difference_update(more)
            self._merge(plain + more)
        words = list(missing)
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self[word] = array("I", found.ids).tobytes()
        for word, letters in heads.items():
            self[word] = self[letters] + self[word[len(letters) :]]

    def _merge(self, words: list[str]) -> None:
        if words:
            ids = self.letters.encode_to_numpy(_END.join(words) + _END)
            data, ends = ids.astype("<u4").tobytes(), (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
            self.update(zip(words, map(data.__getitem__, map(slice, [0, *ends[:-1]], ends))))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One per Python worker, so that its later tasks know the words of earlier ones."""
    return WordIds(path)


def encode(texts: list[str | None], ids: WordIds, end_id: int = END_ID) -> Iterator[bytes]:
    """The ids of each text and the end id, as little-endian 32-bit bytes.

    Texts are cut only at plain spaces and line feeds, which every
    white-space rule of the tokenizer drops, so no token can cross a cut."""
    end = np.array([end_id], dtype="<u4").tobytes()
    parts = [(t or "").replace("\n", " ").split(" ") for t in texts]
    ids.learn(parts)
    for words in parts:
        yield b"".join(map(ids.__getitem__, words)) + end


def pack(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID,
         id_col: str = "doc_id", text_col: str = "text", with_tokens: bool = True) -> DataFrame:
    """One row per piece: document, ``start`` in it, ``length`` (a power of two),
    ``doc_tokens``, ``ids_crc32``, ``sequence_id``, ``offset`` (always 0) and,
    if wanted, the ``tokens`` themselves."""
    if max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    fields = [pa.field("start", pa.int64()), pa.field("length", pa.int64()), pa.field("ids_crc32", pa.int64()), pa.field("doc_tokens", pa.int64())]
    ddl = "start long, length long, ids_crc32 long, doc_tokens long"
    if with_tokens:
        fields.append(pa.field("tokens", pa.list_(pa.int32())))
        ddl += ", tokens array<int>"

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                rows, starts, lengths, sums, totals, ids = [], [], [], [], [], []
                for row, data in enumerate(encode(part.column(1).to_pylist(), known, end_id)):
                    total, at = len(data) // 4, 0
                    for n in piece_lengths(total, max_tokens):
                        rows.append(row)
                        starts.append(at)
                        lengths.append(n)
                        sums.append(zlib.crc32(data[4 * at : 4 * (at + n)]))
                        totals.append(total)
                        at += n
                    if with_tokens:
                        ids.append(data)
                out = [part.column(0).take(pa.array(rows)), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))]
                if with_tokens:
                    flat = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                    out.append(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()), flat))
                yield pa.RecordBatch.from_arrays(out, schema=pa.schema([part.schema.field(0), *fields]))

    kind = docs.schema[id_col].dataType.simpleString()
    packed = docs.select(id_col, text_col).mapInArrow(pieces, f"`{id_col}` {kind}, {ddl}")
    return packed.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
