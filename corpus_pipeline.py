"""From raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes the session, the documents that the stage before kept, and the folder
of the corpus tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import bpe, mixing, near_duplicates, quality, queries, secret_scan
from orderlake.session import require_checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score reaches the limit; the model learns from the labelled ones among them."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = "quality_score"
    scored = quality.score(docs.select(F.struct(*docs.columns).alias("kept"), "text"), model)
    return scored.withColumnRenamed("score", score).where(F.col(score) >= queries.QUALITY_LIMIT).select("kept.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    copies = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by the name of their kind."""
    return secret_scan.redact(docs, docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them, not at all or up to twice."""
    mixed = mixing.mix_sources(docs, keep=docs.columns).where("copies > 0")
    return mixed.select("kept", F.explode(F.sequence(F.lit(1), "copies"))).select("kept.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with its id, language and source."""
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), queries.tokenizer_file()).drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_copies),
    ("secret scan", mask_secrets),
    ("source mixing", mix),
    ("token encoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each result is written below the shared checkpoint folder and read again."""
    base = f"{require_checkpoint_dir(spark)}/corpus-{uuid4()}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
