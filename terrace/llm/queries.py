"""Each operator applied to a folder of tables; every function takes (spark, source folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from terrace.llm import hidden_markov, jaccard, mixing, packing, quality, spot_signatures, token_files, toxicity, url_filter, warc
from terrace.llm.text import residue

#: Host and path rules of the registered URL filter.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _documents(spark: SparkSession, src: str) -> DataFrame:
    return spark.read.parquet(f"{src}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, src: str) -> DataFrame:
    """How likely is each document toxic? One label in five is held out from training."""
    docs, held_out = _documents(spark, src), residue(F.col("doc_id"), 5) == 0
    labels = spark.read.parquet(f"{src}/labels.parquet").filter(~held_out)
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.fit(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, src: str) -> DataFrame:
    """How probable is each document under a hidden Markov model of nine tenths of them?"""
    return hidden_markov.score_texts(_documents(spark, src), residue(F.col("doc_id"), 10) == 0)


def source_mix(spark: SparkSession, src: str) -> DataFrame:
    """How many words does a mix of all sources take of each document?"""
    return mixing.mix(_documents(spark, src)).select("doc_id", "size", "source_size", "target", "taken")


def token_sequences(spark: SparkSession, src: str) -> DataFrame:
    """Write all documents as token sequences and list what the files hold."""
    return token_files.encode_to_files(_documents(spark, src), _tokenizer("byte_bpe_50k.json"))


def document_fingerprints(spark: SparkSession, src: str) -> DataFrame:
    """Fingerprint every document, and see how far an edit moves it."""
    return spot_signatures.fingerprints(_documents(spark, src))


def url_verdicts(spark: SparkSession, src: str) -> DataFrame:
    """Which pages are allowed by their URL?"""
    pages = spark.read.parquet(f"{src}/pages.parquet").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def similar_documents(spark: SparkSession, src: str) -> DataFrame:
    """Which documents share at least 85 % of their four-word shingles, directly or through others?"""
    return jaccard.similar_components(_documents(spark, src), n=4, percent=85)


def quality_verdicts(spark: SparkSession, src: str) -> DataFrame:
    """Which documents read like prose of a known language?"""
    judged = quality.judge(_documents(spark, src))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def packed_sequences(spark: SparkSession, src: str) -> DataFrame:
    """Where does each piece of each document lie in sequences of 2048 tokens?"""
    return packing.pack(_documents(spark, src), _tokenizer("word_bpe_49k.json"))


def archived_pages(spark: SparkSession, src: str) -> DataFrame:
    """Write every page to web archives, equal pages once, and list what the archives hold."""
    archived = warc.archive_pages(spark.read.parquet(f"{src}/pages.parquet"))
    return archived.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
