"""The operators applied to whole tables, one function of ``(spark, data_dir)`` for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.llm import quality, toxicity as toxicity_model
from basketflow.llm.bpe import bpe_digests
from basketflow.llm.decontaminate import benchmark_passages
from basketflow.llm.language import identify_language, train_language_model
from basketflow.llm.lexical import ranked_search
from basketflow.llm.minhash import minhash_components
from basketflow.llm.quality import KEEP_SCORE, quality_score, train_quality_model
from basketflow.llm.samples import attach_labels
from basketflow.llm.simhash import simhash_components
from basketflow.llm.token_counts import token_count
from basketflow.llm.token_files import token_file_index, write_token_files
from basketflow.llm.top_k import finite, top_k_inner_product
from basketflow.llm.toxicity import FLAG_SCORE, toxicity, train_chain
from basketflow.session import new_work_dir
from basketflow.sources.tables import read_table


def vocabulary(name: str) -> str:
    """Path of a public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    digests = bpe_digests(F.col("text"), vocabulary("byte_bpe_50k.json"))
    return read_table(spark, data_dir, "documents").select("doc_id", digests.alias("bpe")).select("doc_id", "bpe.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document (4-word shingles, 4 bits)."""
    found = simhash_components(read_table(spark, data_dir, "documents"), words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by id checksum, is kept out of learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them, by id checksum, is kept out of learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = train_quality_model(attach_labels(docs.where(~held_out), labels, quality.MAX_DOCUMENTS))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    docs = read_table(spark, data_dir, "documents")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text"), vocabulary("piece_bpe_32k.model")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report what is read back from them."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=1)
    return token_file_index(spark, path)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a benchmark item in a document, with its place and word edits."""
    passages = benchmark_passages(F.col("text"), read_table(spark, data_dir, "benchmark"))
    found = read_table(spark, data_dir, "documents").select("doc_id", F.explode(passages).alias("p"))
    return found.select("doc_id", "p.item_id", "p.first_word", "p.end_word", "p.edits")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents flagged as toxic, with the probabilities of both categories.

    The labels give two categories: toxic at all, and toxic in otherwise well-written text, which
    quality filters would keep.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    categories = labels.select("doc_id", F.col("toxic").alias("label_toxic"), ((F.col("toxic") == 1) & (F.col("quality") == 1)).cast("int").alias("label_prose"))
    chain = train_chain(attach_labels(docs, categories, toxicity_model.MAX_DOCUMENTS), ["label_toxic", "label_prose"])
    scored = docs.select("doc_id", toxicity(F.col("text"), chain).alias("p"))
    return scored.select("doc_id", F.col("p.label_toxic").alias("toxic_score"), F.col("p.label_prose").alias("toxic_prose_score")).where(F.col("toxic_score") >= FLAG_SCORE)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector, on components in units of 1/256.

    Vectors with null or non-finite components take no part. They are dropped before rounding,
    which would turn NaN and infinity into finite numbers.
    """
    vectors = read_table(spark, data_dir, "embeddings").where(finite("embedding")).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.call_function("floor", F.lit(256.0) * x.cast("double")).cast("double")).alias("vector"))
    found = top_k_inner_product(vectors, vectors.where("id % 50 = 0"), 5)
    return found.withColumnRenamed("id", "vec_id")


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by its terms."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document by 3-word shingles and a similarity of 85 %, and whether it is the one to keep."""
    found = minhash_components(read_table(spark, data_dir, "documents"), words=3, percent=85)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))
