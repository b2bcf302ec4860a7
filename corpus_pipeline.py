"""From raw documents to packed training sequences, in five stages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from terrace.llm import jaccard, mixing, packing, quality, toxicity
from terrace.llm.text import numbered
from terrace.session import run_dir


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.kept_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not predicted to be toxic, by a model of the labelled ones among them."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.clean_documents(docs, model)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies; documents without words stay.

    A missing id counts as the largest. Of rows that share the smallest id, a hash of the text decides.
    """
    rows = numbered(docs, f"{run_dir(spark, 'one-of-similar')}/rows")
    groups = jaccard.similar_components(rows, key="_row", n=5, percent=80)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64("text").alias("mark"), "_row")
    first = groups.join(rows.select("_row", order.alias("order")), "_row").groupBy("component_id").agg(F.min("order").alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources in their target proportions; documents may be left out, cut or repeated."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", keep_prose),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored before the next reads it."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
