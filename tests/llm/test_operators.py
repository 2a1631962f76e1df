"""Every corpus operator on small made-up rows: nulls, empty, very long and
repeated texts, empty tables and columns whose names clash with the results."""

from __future__ import annotations

import math
import os
import re
import tracemalloc
from collections import Counter
from time import perf_counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revlens.llm import decontaminate, fingerprints, langid, licenses, near_duplicates, ngram_trie, packing, parcels, suffix_dedup, toxicity, urls
from revlens.llm.components import components
from revlens.llm.texts import text_bytes
from revlens.session import BATCH_BYTES, bound_batches

SCHEMA = "doc_id long, text string, lang string, score string, spans string, n_words string, component_id string, length string"
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards brew a very strange potion tonight"
PROSE = {
    "en": "the river runs through the quiet valley and the people who live there walk along it every morning before work",
    "de": "der Fluss fließt durch das stille Tal und die Leute die dort wohnen gehen jeden Morgen vor der Arbeit daran entlang",
}


def frame(spark, texts, langs=None):
    rows = [(i, t, (langs or {}).get(i), *"abcde") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcdeé"), rng.integers(1, 7)))
    long = " ".join(word() for _ in range(6000))
    base = [" ".join(word() for _ in range(rng.integers(1, 80))) for _ in range(30)]
    near = [long[:3000], long[:3000] + " odd end", long[:2990]]
    shared = [f"{b} {PASSAGE} {a}" for a, b in zip(base[:8], base[8:16])]
    return [None, "", "  \n", "x", *base, *shared, long, long, *near, base[0], PASSAGE, "a" * 400, "a" * 300]


def test_repeated_passages_match_brute_force(spark, texts):
    found = suffix_dedup.remove_repeats(frame(spark, texts)).collect()
    seen: set[bytes] = set()
    expected = {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone, own = np.zeros(len(data), bool), set()
        for k in range(len(data) - 49):
            own.add(data[k : k + 50])
            if data[k : k + 50] in seen:
                gone[k : k + 50] = True
        seen |= own
        expected[i] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == expected
    assert all(r["n_bytes"] - sum(s["end"] - s["start"] for s in r["spans"]) == len(r["kept"]) for r in found)


def test_copies_of_a_passage_travel_once():
    def text_sent(copies):
        texts = pa.table({"doc_id": np.arange(copies), "text": [PASSAGE] * copies})
        *_, mark, doc = suffix_dedup.suffixes(*text_bytes(pa.array([PASSAGE] * copies)))
        marked = pa.Table.from_batches(parcels.pack("part", doc * 0, {"ids": doc, "marks": mark.astype(np.uint32)}))
        moved = suffix_dedup.moving_suffixes(texts, marked, np.array([], dtype="S24"), 8)
        return len(parcels.unpack([moved], {"bytes": np.uint8}, text="bytes")[0])

    assert text_sent(500) == text_sent(1) > 0


def test_whole_characters_leave_valid_text(spark):
    repeated = "é" * 60
    rows = suffix_dedup.remove_repeats(frame(spark, [repeated, "a" + repeated + "ü"]), length=51, whole_characters=True).collect()
    assert all(bytes(r["kept"]).decode() is not None for r in rows)


def test_near_duplicates_match_brute_force(spark, texts):
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()}
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [min(old, new) if g in (old, new) else g for g in group]
    assert {i: r["component_id"] for i, r in found.items()} == dict(enumerate(group))
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in enumerate(sets)}


def test_search_equals_comparing_all_sets():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 62, 300, dtype=np.uint64)
    sets = [np.unique(np.concatenate((rng.choice(base, 180, replace=False) if i % 3 else base[: 150 + i], rng.integers(0, 1 << 62, i % 7, dtype=np.uint64)))) for i in range(40)]
    index = near_duplicates.Inverted(np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets]))))
    for s in sets:
        near = [i for i, o in enumerate(sets) if len(np.intersect1d(s, o)) >= 0.8 * len(np.union1d(s, o))]
        assert near_duplicates.links_to(s, index, 0.8).tolist() == near


def test_marks_tell_large_sets_apart():
    rng = np.random.default_rng(5)
    draw = lambda n: rng.integers(0, 1 << 63, n, dtype=np.uint64)
    base = draw(5000)
    sets = [base, np.concatenate((base[:2500], draw(2500))), np.concatenate((base[:4000], draw(50))), np.concatenate((base[100:], draw(90))), draw(5000)]
    marks = near_duplicates.parity_marks(np.concatenate(sets), np.concatenate(([0], np.cumsum([len(x) for x in sets]))))
    pairs = np.array([(i, j) for i in range(5) for j in range(i)])
    least = near_duplicates.fewest_differences(marks, pairs[:, 0], pairs[:, 1])
    assert all(n <= len(np.setxor1d(sets[i], sets[j])) for n, (i, j) in zip(least, pairs))
    a, b = near_duplicates.likely_links(np.zeros(5, np.int64), np.array([len(x) for x in sets]), marks, 0.8)
    assert {frozenset(x) for x in zip(a.tolist(), b.tolist())} <= {frozenset((0, 3)), frozenset((0, 2)), frozenset((2, 3))} and len(a)


def test_long_texts_reach_python_in_bounded_batches(spark):
    bound_batches(spark)
    rows = spark.range(0, 1500, 1, 1).select(F.repeat(F.lit("long text "), 2000).alias("text"))
    sizes = rows.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long").collect()
    assert len(sizes) > 1 and max(r["n"] for r in sizes) < 2 * BATCH_BYTES


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 12)] + [(30, 20), (20, 25), (7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 13)}, 20: 20, 25: 20, 30: 20}


def test_model_scores_match_the_formula(spark, texts):
    found = {r["doc_id"]: r for r in ngram_trie.score_texts(frame(spark, texts), F.col("doc_id") % 4 != 1).collect()}
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for t in texts]
    one, two = Counter(), Counter()
    for i, w in enumerate(tokens):
        if i % 4 != 1:
            one.update(w)
            two.update(zip([None, *w], w))
    total, mu = sum(one.values()), ngram_trie.MU
    q = lambda w: (one[w] + 0.5) / (total + 0.5 * (len(one) + 1))
    for i, w in enumerate(tokens):
        score = sum(math.log10((two[a, b] + mu * q(b)) / (one[a] + mu)) for a, b in zip([None, *w], w))
        assert found[i]["score"] == pytest.approx(score, rel=1e-3, abs=1e-3)
        assert found[i]["base_score"] == pytest.approx(sum(math.log10(q(b)) for b in w))
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(w), sum(one[b] > 0 for b in w), total)


def test_rising_sequences_survive_coding():
    for values in ([], [0], [5, 5, 9], sorted(np.random.default_rng(1).integers(0, 1 << 60, 999).tolist())):
        data = np.array(values, dtype=np.uint64)
        assert ngram_trie.EliasFano.decode(memoryview(ngram_trie.EliasFano.encode(data)))[0].tolist() == values


def test_packing_gives_back_every_token(spark, texts):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = [*texts, "Don't <|endoftext|> split here, 12 cafés\x1c!", "naïve ÀÉ ſtraße Straße STRASSE ñandú ÿ e\u0301 a_b x--y hello\0world ǆ İ Ωσς", "日本語 テキスト, Привет! мир"]
    pieces = packing.pack(frame(spark, own), path).orderBy("doc_id", "start").collect()
    assert all(p["length"] & (p["length"] - 1) == 0 and p["length"] <= 2048 for p in pieces)
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    whole = Tokenizer.from_file(path)
    for i, t in enumerate(own):
        assert [x for p in pieces if p["doc_id"] == i for x in p["tokens"]] == whole.encode(t or "", add_special_tokens=False).ids + [1]


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(2)
    make = lambda lang: " ".join(rng.choice(PROSE[lang].split(), 12))
    langs = {i: ("en", "de")[i % 2] for i in range(40)}
    model = langid.fit(frame(spark, [make(langs[i]) for i in range(40)], langs))
    asked = langid.identify(frame(spark, [make("en"), make("de"), None, "12 !", "½ ²", "Wohnungen durchfließt", make("de") * 500]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in asked] == ["en", "de", "und", "und", "und", "de", "de"]
    assert all(0 <= r["score"] <= 1 for r in asked)
    empty = langid.fit(frame(spark, ["text"]))
    assert langid.identify(frame(spark, ["text"]), empty).first()["lang_pred"] == "und"


def test_toxic_texts(spark):
    rng = np.random.default_rng(4)
    words = PROSE["en"].split()
    make = lambda bad: " ".join([*rng.choice(words, 20), *(["idiot", "gruntle" + words[int(rng.integers(9))]] if bad else [])])
    rows = frame(spark, [make(i % 5 == 0) for i in range(300)]).withColumn("toxic", (F.col("doc_id") % 5 == 0).cast("int"))
    model = toxicity.fit(rows, rows)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_texts(frame(spark, [make(True), make(False), None, "", make(False) * 300]), model).collect()}
    assert scores[0] >= 0.7 and max(scores[i] for i in (1, 2, 3, 4)) < 0.7
    unlabelled = toxicity.fit(rows, rows.limit(0))
    assert toxicity.score_texts(frame(spark, ["you idiot moron", "good day"]), unlabelled).where("score > 0.5").count() == 1


def test_urls(spark):
    pages = spark.createDataFrame([(1, "http://A.Example.org/es/x?q", "h"), (2, "https://x.com/de/1", "h"), (3, None, "h"), (4, "no scheme", "h"), (5, "http://best-casino.net/play", "h"),
                                   (6, "http://city-library.net/books", "h"), (7, "http://notexample.org/es/", "h"), (8, "http://x.net/" + "ab/" * 5000, "h")], "page_id int, url string, host string")
    rules = [urls.Rule("allow", "org/"), urls.Rule("block", "example.org/es/"), urls.Rule("block", "com/de/")]
    found = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in urls.judge(pages, rules, urls.fit(urls.labelled_urls(spark))).collect()}
    assert found[1] == ("a.example.org", "example.org/es/", "block") and found[2][1:] == ("com/de/", "block")
    assert found[3] == found[4] == ("", None, "allow")
    assert found[5][2] == "block" and found[6][2] == "allow" and found[7][1:] == ("org/", "allow")


def test_license_notices(spark):
    docs = frame(spark, [None, "", "Intro.\nReleased under the MIT License.\nMore", "CC-BY cc by. all RIGHTS reserved", "xcc by all rights", "word " * 9000 + "cc by"])
    found = {r["doc_id"]: r for r in licenses.scan(docs, licenses.word_order(docs)).collect()}
    assert (found[0]["n_words"], found[0]["labels"], found[0]["score"], found[0]["first_word"]) == (0, "", 0.0, None)
    assert (found[2]["base_labels"], found[2]["labels"], found[2]["n_base"]) == ("", "mit", 0)
    assert (found[3]["n_base"], found[3]["first_word"], found[3]["last_word"], found[3]["base_labels"]) == (3, 0, 4, "cc-by,reserved")
    assert found[4]["n_base"] == 0 and found[5]["first_word"] == 9000


def test_wrapped_license_notices(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files"
    bsd = " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that"
    narrow = bsd.replace(" * ", "").replace(" ", "\n")
    docs = frame(spark, [mit, bsd, narrow, *(f"{PASSAGE} " * n + mit for n in range(1, 6)), mit.replace("\n", f"\n{PASSAGE} " * 4)])
    found = {r["doc_id"]: r["labels"] for r in licenses.scan(docs, licenses.word_order(docs)).collect()}
    assert [found[i] for i in range(9)] == ["mit", "bsd", "bsd", *["mit"] * 5, ""]


def test_scattered_words_are_no_notice(spark):
    text = "The band released nine songs. Under the bridge, a student from MIT lost his driving license."
    docs = frame(spark, [text])
    assert licenses.scan(docs, licenses.word_order(docs)).first()["labels"] == ""


def test_notices_match_brute_force(spark):
    notices = [("a b c d e f g h i j", "ten"), ("a b a c", "four"), ("k l", "two"), ("a a", "one")]
    rng = np.random.default_rng(5)
    letters = [list(rng.choice(list("abcdefghijklmn"), rng.integers(0, 14))) for _ in range(150)]
    docs = [x + n.split()[rng.integers(0, 2) :] + letters[-i] for i, x in enumerate(letters[:60]) for n in [notices[i % 4][0]]] + letters
    expected = {}
    for i, text in enumerate(docs):
        for notice, label in notices:
            own, length = set(notice.split()), len(notice.split())
            best = max((len(own & set(text[k : k + length])) / len(own) for k in range(len(text))), default=0)
            if best >= 0.9:
                expected[i, label] = best
    rows = frame(spark, ["\n".join(x) if i % 2 else ", ".join(x) for i, x in enumerate(docs)])
    found = rows.select("doc_id", F.explode(licenses.notice_matches(F.col("text"), licenses.word_order(rows, notices), notices)).alias("m")).collect()
    assert len(found) == len(expected) > 100 and {(r["doc_id"], r["m"]["label"]): r["m"]["share"] for r in found} == expected


def test_phrases_are_whole_words_and_edges_count_no_word(spark):
    docs = frame(spark, ["...", "xcc by, cc bye cc-by!", "(All rights\nreserved)", "écc by cc byé", "cc by cc by"])
    found = licenses.scan(docs, licenses.word_order(docs)).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"]) for r in found] == [
        (0, 0, None, None), (6, 1, 4, 4), (3, 1, 0, 0), (4, 0, None, None), (4, 2, 0, 2)]


def test_scan_costs_little_more_than_cutting_texts_into_words(spark, tmp_path):
    texts = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", "id", F.repeat(F.lit(f"{PASSAGE}. "), 30)).alias("text"))
    texts.write.parquet(str(tmp_path / "texts"))
    docs = spark.read.parquet(str(tmp_path / "texts"))

    def seconds(rows):
        taken = []
        for _ in range(4):
            start = perf_counter()
            rows.write.format("noop").mode("overwrite").save()
            taken.append(perf_counter() - start)
        return min(taken)

    cut = seconds(docs.select(F.size(F.split("text", "[^a-z0-9]++"))))
    assert seconds(licenses.scan(docs, licenses.word_order(docs))) < 7 * cut


def test_leaks_with_other_numbers_and_names(spark):
    item = "If farmer Alice has 12 apples and gives 5 kg of them to Bob, how much fruit does Alice keep for the winter market?"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short one"), (4, "")], "item_id int, text string")
    swapped = item.replace("Alice", "Carol").replace("12", "90").replace("5", "7")
    mixed = item.replace("Alice has", "Carol has").replace("12", "90")
    docs = frame(spark, [None, "", f"{PASSAGE}. {item} {PASSAGE}", f"{PASSAGE}. {swapped}", f"{PASSAGE}. {mixed}", PASSAGE, PASSAGE * 2000])
    found = {(r["doc_id"], r["item_id"]): r["verbatim"] for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {(2, 1): True, (3, 1): False}
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).isEmpty()


def test_leaks_full_of_numbers(spark):
    items = ["What is 12 plus 7?", "Solve 3 x + 12 = 48 and 5 y - 7 = 18"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    other = [x.replace("12", "13") for x in items]
    found = decontaminate.find_leaks(frame(spark, [f"{PASSAGE} 5. {x} {PASSAGE}" for x in items + other]), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["verbatim"]) for r in found} == {(0, 0, True), (1, 1, True)}


def test_leaks_with_values_of_other_lengths(spark):
    tom = "Tom has 5 apples. Tom buys 3 more apples. How many apples does Tom have?"
    mill = "The old mill where Anna works grinds about 950 sacks of grain in every single week of a dry summer"
    benchmark = spark.createDataFrame([(1, tom), (2, mill)], "item_id int, text string")
    docs = [tom.replace("Tom", "Lisa"), tom.replace("Tom", "Mary Ann"), mill.replace("950", "1,200"), mill.replace("Anna", "Mary Ann").replace("950", "3.5"),
            mill.replace("950", "nearly one thousand"), tom.replace("Tom", "Lisa", 1).replace("Tom", "Carl", 1)]
    found = decontaminate.find_leaks(frame(spark, [f"{PASSAGE}. {d} {PASSAGE}" for d in docs]), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 1), (1, 1), (2, 2), (3, 2), (4, 2)]


def test_fingerprints(spark, texts):
    rows = fingerprints.fingerprint(frame(spark, texts)).collect()
    by_text: dict[str, set] = {}
    for r in rows:
        by_text.setdefault(r["text"] or "", set()).add(r["fingerprint"])
    assert all(len(v) == 1 for v in by_text.values())
    long = next(t for t in texts if t and len(t) > 9000)
    pairs = fingerprints.fingerprint(frame(spark, [long, "other start " + long, long[::-1]])).orderBy("doc_id")
    first, moved, other = (r["fingerprint"] for r in pairs.collect())
    near = spark.createDataFrame([(first, moved, other)], "a string, b string, c string").select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.likeness(F.col("a"), F.col("c"))).first()
    assert near[0] > 0.9 and near[1] < 0.3


def test_empty_tables(spark):
    none = frame(spark, [])
    assert suffix_dedup.remove_repeats(none).isEmpty() and near_duplicates.near_duplicates(none).isEmpty()
    assert ngram_trie.score_texts(none, F.lit(True)).isEmpty() and fingerprints.fingerprint(none).isEmpty()
    assert licenses.scan(none, licenses.word_order(none)).isEmpty()
    assert toxicity.score_texts(none, toxicity.fit(none, none.withColumn("toxic", F.lit(1)))).isEmpty()


def test_unseen_words_fall_back_to_their_longest_known_grams():
    evidence = np.log(np.array([[8, 2], [6, 4], [1, 9], [5, 5], [1, 1]], np.float32))  # the last row tells nothing
    model = langid.LanguageModel(["de", "en"], {"haus": 0}, {" ha": 1, "aus": 2, "x": 3}, evidence)
    scores = langid.WordScores(model)
    scores.learn(["haus", "haus", "haut", "hax", "maus", "x", "qq"])
    expected = {"haus": evidence[0], "haut": evidence[1], "hax": evidence[1], "maus": evidence[2], "x": evidence[3], "qq": evidence[4]}
    assert set(scores) == set(expected)
    for word, own in expected.items():
        assert np.allclose(scores.table[scores[word]], own - own.max())
    many = [f"haus{i}" for i in range(3000)]  # more than the table first holds
    scores.learn(many)
    assert np.allclose(scores.table[scores["haus2999"]], evidence[[1, 2]].mean(axis=0) - evidence[[1, 2]].mean(axis=0).max())


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_a_large_group_of_edited_copies_matches_brute_force(spark, monkeypatch, similarity):
    """Copies that were edited apart are about as similar to each other as the limit asks."""
    monkeypatch.setattr(near_duplicates, "GROUP_NODES", 20)
    monkeypatch.setattr(near_duplicates, "PIECE_NODES", 30)
    rng = np.random.default_rng(8)
    words = [f"w{k}" for k in rng.integers(0, 400, 200)]
    texts = []
    for _ in range(150):
        copy = list(words)
        for k in rng.integers(0, len(copy), rng.integers(1, 6)):
            copy[k] = f"e{rng.integers(1 << 30)}"
        texts.append(" ".join(copy))
    texts += [" ".join(words[:15]) + f" tail {k} of its own {k * k} words {k + 7}" for k in range(60)]  # they share a passage only
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in (t.split() for t in texts)]
    least = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= round(100 * similarity) * len(sets[i] | sets[j]):
                a, b = least[i], least[j]
                least = [min(a, b) if x in (a, b) else x for x in least]
    found = near_duplicates.near_duplicates(frame(spark, texts), similarity, 4).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(least))
    assert 1 < len(set(least)) < len(texts)


def test_unpacked_texts_are_held_once():
    piece = np.frombuffer(np.random.default_rng(5).bytes(1 << 20), np.uint8)
    packed = [b for _ in range(16) for b in parcels.pack("to", np.zeros(1, np.int64), {"ids": np.ones(1, np.int64)}, ("bytes", piece, np.zeros(1, np.int64), np.array([len(piece)])))]
    tracemalloc.start()
    try:
        ids, data = parcels.unpack(packed, {"ids": np.int64, "bytes": np.uint8}, text="bytes")
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(ids) == 16 and bytes(data) == piece.tobytes() * 16
    assert peak < 1.6 * len(data)


def test_marks_are_dealt_a_few_at_a_time():
    dealt = []

    class Documents:
        """Takes the first function that rows would be handed to."""

        def __getattr__(self, name):
            return lambda *args: self

        def mapInArrow(self, function, ddl):
            dealt.append(function)
            return self

    suffix_dedup._repeated_marks(Documents(), 8, 50)
    letters = np.random.default_rng(5).integers(97, 123, 24 << 20, dtype=np.uint8).tobytes().decode()  # made up: no string repeats
    pieces = [pa.RecordBatch.from_pydict({"doc_id": [k], "text": [letters[k << 20 : (k + 1) << 20]]}) for k in range(24)]
    tracemalloc.start()
    try:
        for _ in dealt[0](iter(pieces)):
            pass
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 80 << 20, f"{peak >> 20} MB"
