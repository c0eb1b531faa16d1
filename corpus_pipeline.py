"""Preparing a text corpus for training, stage by stage.

Each stage takes the documents that the one before it kept, and all but the last return
documents with the same columns. The stages' results are written and read again in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.byte_pairs import decode, encode, read_ranks
from starload.llm.leaks import find_leaks
from starload.llm.quality import ACCEPTED, fit_quality, quality_score, training_labels
from starload.llm.secrets import mask_secrets
from starload.llm.similar import similar_documents
from starload.operators.joins import broadcast_if_small
from starload.session import configure, new_run_dir
from starload.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the labelled ones, rejects.

    Null and empty texts get the score of a text that tells nothing, so they follow the share
    of good labels.
    """
    model = fit_quality(docs, training_labels(read_table(configure(spark), sf_dir, "labels")))
    return docs.where(quality_score("text", model) >= ACCEPTED)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id.

    Documents without words or without an id are in no group and stay; rows that share an id
    share its fate.
    """
    configure(spark)
    copies = similar_documents(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items, with or without replaced words."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(broadcast_if_small(leaks), "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts; every document stays, and ``n_chars`` follows its text."""
    configure(spark)
    masked = docs.withColumn("text", mask_secrets("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and whether they decode to exactly its text.

    A null text counts as an empty one and has no ids.
    """
    configure(spark)
    ranks = read_ranks()
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return (docs.select("doc_id", "lang", "source", text.alias("bytes"), encode("text", ranks).alias("ids"))
            .select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
                    (decode("ids", ranks) == F.col("bytes")).alias("exact")))


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns what the last one made."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
