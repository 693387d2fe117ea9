"""A training corpus from raw documents: five stages, each reading what the one before has written.

Language identification and the quality classifier drop what they reject, near-duplicate removal
keeps one document of each group, decontamination drops documents that hold benchmark passages,
and the last stage encodes what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.llm.bpe import bpe_checked
from basketflow.llm.decontaminate import benchmark_passages
from basketflow.llm.language import identify_language, train_language_model
from basketflow.llm.quality import KEEP_SCORE, MAX_DOCUMENTS, quality_score, train_quality_model
from basketflow.llm.reports import vocabulary
from basketflow.llm.samples import attach_labels
from basketflow.llm.simhash import simhash_components
from basketflow.session import new_work_dir
from basketflow.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised with enough confidence."""
    return docs.where(identify_language(F.col("text"), train_language_model(docs))["accepted"])


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from those that have labels."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    model = train_quality_model(attach_labels(docs, labels, MAX_DOCUMENTS))
    return docs.where(quality_score(F.col("text"), model) >= KEEP_SCORE)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id, or any one if none has an id.

    Ids may repeat or be missing, so rows are told apart by a key of their own. It is written with
    them, as it could come out differently each time the rows are read.
    """
    path = new_work_dir(spark, "keyed-rows")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    groups = simhash_components(rows.select("row_key", "text"), words=4, max_bits=4, id_col="row_key").select("row_key", "component")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_key"))
    kept = groups.join(rows.select("row_key", "doc_id"), "row_key").groupBy("component").agg(F.min(order)["row_key"].alias("row_key"))
    others = groups.select("row_key").join(kept, "row_key", "left_anti")
    return rows.join(others, "row_key", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return docs.where(F.size(benchmark_passages(F.col("text"), read_table(spark, sf_dir, "benchmark"))) == 0)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    done = docs.select("doc_id", bpe_checked(F.col("text"), vocabulary("byte_bpe_50k.json")).alias("bpe"))
    return done.select("doc_id", "bpe.ids", F.size("bpe.ids").alias("n_tokens"), "bpe.decodes")


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written to the shared folder and read again."""
    path = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
