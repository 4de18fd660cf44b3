"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mask secrets, encode.

Every stage takes (spark, docs, tables_dir), works on all documents that the stage before it kept,
and returns a DataFrame that is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import bpe, contamination, neardup, quality, secrets
from podium.sources.tables import read_table
from podium.workspace import cut_lineage


def _with_key(docs: DataFrame) -> DataFrame:
    """Add a key by which findings reach their rows, also those without an id or with a repeated one."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from the labelled ones, does not reject."""
    return quality.keep(docs, quality.train(docs, "quality", labels=read_table(spark, tables_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least id."""
    return neardup.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = _with_key(docs)
    found = contamination.contaminated(keyed, read_table(spark, tables_dir, "benchmark"), id_col="row_key")
    found = cut_lineage(found.select(F.col("row_key").alias("found")).distinct())
    return keyed.join(found, keyed.row_key == found.found, "left_anti").drop("row_key")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials masked."""
    keyed = _with_key(docs)
    masked = secrets.mask_secrets(keyed, secrets.secret_findings(keyed, "row_key"), "row_key").drop("row_key")
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    return bpe.encode_documents(docs, bpe.default_tokenizer())


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return docs
