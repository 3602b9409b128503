"""Reports over the corpus tables `documents`, `labels`, `pages` and `embeddings` of a folder.

Each function takes the session and the folder, applies one operator to the whole table
and returns one row per document, page or neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    bpe,
    embedding_duplicates,
    mixing,
    near_duplicates,
    neighbours,
    passages,
    quality,
    repeated_bytes,
    secret_scan,
    url_filter,
)

VOCABULARY = "byte_bpe_50k.json"
PAGE_RULES = (
    url_filter.Rule("allow", "org/"),
    url_filter.Rule("block", "example.org/es/"),
    url_filter.Rule("block", "example.org/en/1"),
    url_filter.Rule("allow", "com/fr/"),
    url_filter.Rule("block", "com/de/"),
)
#: Documents that score less are of low quality.
QUALITY_LIMIT = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The vocabulary file in the folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded text for every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    tokens = bpe.encode(docs, tokenizer_file()).drop("text")
    return bpe.decode(tokens, tokenizer_file()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train(docs, _table(spark, folder, "labels"))
    return quality.score(docs, model).select(
        "doc_id",
        quality.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_LIMIT).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth vector."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate vectors that each vector belongs to, and whether it is the one kept."""
    return embedding_duplicates.near_duplicates(_table(spark, folder, "embeddings"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by rule or by its host's reputation."""
    return url_filter.judge_pages(_table(spark, folder, "pages"), PAGE_RULES)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["rank"] == secret_scan.KINDS.index(kind))).cast("long")
    base = F.filter("secrets", lambda s: s["rank"] < secret_scan.KINDS.index("entropy"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secret_scan.written(base), 256).alias("base_sha256"),
        secret_scan.written(F.col("secrets")).alias("spans"),
    )


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that a document shares with another one, changed words allowed."""
    return passages.shared_passages(_table(spark, folder, "documents"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it is the one kept."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text without strings of 200 bytes that occur elsewhere too."""
    left = repeated_bytes.remove_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
