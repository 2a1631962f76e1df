"""Corpus queries over a landing folder: each applies one operator, with its
production parameters, to every row of its table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontaminate, exact_dedup, langid, licenses, near_duplicates, ngram_trie, packing, suffix_dedup, toxicity, urls


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(modulus: int, id_col: str = "doc_id") -> Column:
    """Which of ``modulus`` parts a document belongs to; part 1 is held out of training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % modulus, F.lit(1))


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the part not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = langid.fit(docs.where(fold(3) != 1))
    return langid.identify(docs.drop("lang"), model).select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def sequence_packing(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens as sequences of power-of-two length."""
    packed = packing.pack(table(spark, folder, "documents"), tokenizer_file(folder=tokenizers), with_tokens=False)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of the part not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(F.col("toxic").isNotNull() & (fold(3) != 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    model = toxicity.fit(docs, docs.join(labels, "doc_id"))
    return toxicity.score_texts(docs, model).select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


URL_RULES = (urls.Rule("allow", "org/"), urls.Rule("block", "example.org/es/"), urls.Rule("block", "example.org/en/1"), urls.Rule("allow", "com/fr/"), urls.Rule("block", "com/de/"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl keeps each page, judged by its address."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    model = urls.fit(urls.labelled_urls(spark))
    return urls.judge(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict", "unwanted")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = licenses.scan(docs, licenses.word_order(docs))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the benchmark in documents, also with other numbers and names."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    found = suffix_dedup.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document: sets of four-word shingles, similarity 0.85."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), similarity=0.85, shingle_words=4)


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under an n-gram model of the part not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(5) == 1
    return ngram_trie.score_texts(docs, ~held_out).withColumn("held_out", held_out)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which one of them stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))
