"""The operators applied to whole tables with production settings, one function per result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (decontaminate, divergence, language, licenses, packing, quality, repeats, scoring, simhash, toxicity,
                        urls, warc, whitening)

ASCII_SPACE = r"[ \t\n\x0B\f\r]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "documents")


def fold(folds: int):
    """A document's fold for held-out tests, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document, learned from six of seven folds."""
    return scoring.score(documents(spark, root), learn_from=fold(7) != 2).select(
        "doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four of five folds."""
    docs = documents(spark, root).select("doc_id", "text", "lang", (fold(5) == 0).alias("held_out"))
    return language.identify(docs, learn_from=~F.col("held_out")).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from two of three folds."""
    scored = toxicity.score(documents(spark, root), table(spark, root, "labels"), learn_from=fold(3) != 1)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


#: Hosts and paths with a fixed verdict; the longest that fits a URL counts.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    pages = table(spark, root, "pages").select("page_id", "url")
    return urls.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its archive record tells it, after writing, normalising and reading archives."""
    return warc.archive_pages(table(spark, root, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Every document with each benchmark passage that it holds, replaced words allowed."""
    return decontaminate.overlaps(documents(spark, root), table(spark, root, "benchmark"))


def packing_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packing.pack(documents(spark, root), packing_tokenizer(), length=4096, end_id=2)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and a keep-or-drop verdict for every document."""
    return quality.judge(documents(spark, root), table(spark, root, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group: three-word shingles, up to two bits apart."""
    return simhash.near_duplicates(documents(spark, root), shingle=3, distance=2).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once passages of 35 or more repeated words are removed."""
    docs = documents(spark, root)
    words = F.trim(F.regexp_replace("kept", ASCII_SPACE, " "))
    cut = repeats.without_repeats(docs, window=35).select("key", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
    return docs.select("doc_id", repeats.text_key("text").alias("key")).join(cut, "key").select(
        "doc_id", "n_words", "n_removed", "kept_sha256")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases in every document, and labels from these and from longer notices."""
    found = licenses.find_licenses(documents(spark, root))
    labels = F.array_sort(F.array_union("phrase_labels", F.col("notices.label")))
    score = F.when(F.col("n_phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0)))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), score.alias("score"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the words that set each one apart."""
    return divergence.audit(documents(spark, root), min_docs=30, top=50)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the 16 strongest directions of all embeddings, each scaled to variance one."""
    return whitening.whiten(table(spark, root, "embeddings"), "vec_id", "embedding", components=16)
