"""A training corpus from raw documents, in stages that each read what the one before has written.

``run(spark, folder)`` drops low-quality documents, keeps one of each group of near duplicates, drops
documents that repeat benchmark passages, masks credentials, and encodes what is left as tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, credentials, decontamination, quality, simhash
from marquee.llm.frames import read_table
from marquee.llm.queries import tokenizer_file
from marquee.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier, trained on the folder's labels, rejects."""
    model = quality.train(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return quality.accepted(docs, model)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def masked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials inside texts by a mark."""
    return credentials.masked(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, their number, and the readable text that they decode to."""
    path = tokenizer_file()
    rows = docs.select("doc_id", "lang", "source", bpe.encode(F.col("text"), path).alias("ids"))
    return rows.select("*", F.size("ids").alias("n_tokens"), bpe.decode(F.col("ids"), path, spaced=False).alias("decoded"))


STAGES = [
    ("good documents", good_documents),
    ("distinct documents", distinct_documents),
    ("unseen documents", unseen_documents),
    ("masked documents", masked_documents),
    ("encoded documents", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each one's result is written to the shared checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
