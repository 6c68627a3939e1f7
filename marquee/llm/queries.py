"""The text operators over the tables of a folder: documents, labels, benchmark and pages.

Each function takes (spark, folder) and returns one row per document or page.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    alignment, bpe, credentials, decontamination, language, ngram_trie, page_text, personal_data, prefix_hashes, quality, resampling, simhash, token_counts,
)
from marquee.llm.frames import digest, read_table, whole_text
from marquee.llm.neighbours import beside
from marquee.llm.spans import listed

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def tokenizer_file(name: str = WORD_TOKENIZER) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names; every executor opens it by this path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int, held: int) -> Column:
    """A fixed share of the documents, by the checksum of their ids, that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == held, F.lit(False))


def _counts(kinds: Iterable[str]) -> list[Column]:
    of = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return [of(kind).alias(f"n_{kind}") for kind in kinds]


def _digests(spans: Column, kept: Column) -> list[Column]:
    return [digest(listed(kept)).alias("base_sha256"), listed(spans).alias("spans")]


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's main text and its length."""
    found = page_text.main_text(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts per kind, and their places."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data.personal_data(F.col("text")).alias("spans"))
    base = F.filter("spans", lambda s: s.kind.isin(*personal_data.BASE))
    return found.select("doc_id", *_counts(personal_data.BASE), *_digests(F.col("spans"), base))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of words, and of vocabulary pieces in the best split, of each document."""
    docs = read_table(spark, folder, "documents")
    counts = token_counts.count_tokens(F.col("text"), tokenizer_file(PIECE_VOCABULARY))
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint beside those of an edited copy and of the next document.

    Documents without an id have no place in the order and are followed by themselves.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", whole_text().alias("text"))
    ordered = beside(docs.where("doc_id is not null"), F.col("doc_id"), F.col("text"), {"following": F.col("text")}, ring=True)
    rows = ordered.unionByName(docs.where("doc_id is null").withColumn("following", F.col("text")))
    compared = prefix_hashes.compared(F.col("text"), F.col("following"))
    return rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), compared.alias("c")).select("doc_id", "n_chars", "c.*")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens, and the text decoded from them, as digests."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", bpe.digests(F.col("text"), tokenizer_file()).alias("d")).select("doc_id", "d.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, from labels outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train(docs, read_table(spark, folder, "labels").where(~_held_out(4, 2)))
    scored = docs.select("doc_id", _held_out(4, 2).alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPTED).cast("int"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, from the known languages outside the held-out third."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~_held_out(3, 1)))
    found = docs.select("doc_id", _held_out(3, 1).alias("held_out"), language.predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts per kind, and their places."""
    found = credentials.credentials(read_table(spark, folder, "documents"))
    strong = F.filter("spans", lambda s: s.kind.isin(*credentials.STRONG))
    return found.select("doc_id", *_counts(credentials.STRONG), *_digests(F.col("spans"), strong))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    found = decontamination.benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        digest(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark, with every document's weight."""
    return resampling.resampled(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model of the documents outside the held-out tenth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = ngram_trie.train(docs.where(~_held_out(10, 0)))
    found = docs.select("doc_id", _held_out(10, 0).alias("held_out"), ngram_trie.score(F.col("text"), model).alias("s"))
    total = F.lit(model.vocabulary.total).cast("long").alias("train_tokens")
    return found.select("doc_id", "held_out", "s.n_tokens", "s.n_known", total, "s.base_score", "s.score")


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in each document."""
    return alignment.token_links(read_table(spark, folder, "documents"), tokenizer_file(BYTE_VOCABULARY), tokenizer_file(PIECE_VOCABULARY))
