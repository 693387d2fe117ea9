"""What the classifiers do with unknown languages, wrong labels, several languages and nothing to learn from."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from basketflow.llm import reports
from basketflow.llm.language import identify_language, train_language_model
from basketflow.llm.samples import attach_labels
from basketflow.llm.toxicity import FLAG_SCORE, toxicity, train_chain
from basketflow.sources.tables import read_table


def test_unknown_languages_are_rejected_despite_wrong_labels(spark, sf_mid):
    docs = read_table(spark, sf_mid, "documents")
    wrong = F.when(F.crc32(F.col("doc_id").cast("string")) % 250 == 0, F.when(F.col("lang") == "en", "de").otherwise("en")).otherwise(F.col("lang"))
    model = train_language_model(docs.withColumn("lang", wrong))
    rng = random.Random(2)
    # Made-up gibberish and letters that the model has never seen.
    odd = ["".join(rng.choice("qxzjkwvy") for _ in range(7)) for _ in range(60)]
    new = spark.createDataFrame([(-1, " ".join(odd)), (-2, "Съешь же ещё этих мягких французских булок " * 5)], "doc_id long, text string")
    assert new.where(identify_language(F.col("text"), model)["accepted"]).count() == 0
    assert docs.where("text IS NOT NULL").where(~identify_language(F.col("text"), model)["accepted"]).count() < 20


def test_toxic_documents_are_found_in_every_language(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.1", "documents")
    labels = read_table(spark, f"{data_root}/sf0.1", "labels").select("doc_id", "toxic")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    chain = train_chain(attach_labels(docs.where(~unseen), labels, 6000), ["toxic"])
    judged = docs.where(unseen).join(labels.dropna(), "doc_id").select("lang", F.col("toxic").alias("truth"), (toxicity(F.col("text"), chain)["toxic"] >= FLAG_SCORE).alias("flagged"))
    seen = Counter(map(tuple, judged.collect()))
    for lang in ("en", "de", "fr", "es"):
        assert seen[lang, 1, True] > 0.8 * (seen[lang, 1, True] + seen[lang, 1, False]), lang
        assert seen[lang, 0, True] < 0.03 * seen[lang, 0, False], lang


def test_pipeline_and_reports_with_nothing_to_learn_from(spark, sf_small, tmp_path):
    docs = read_table(spark, sf_small, "documents")
    for name, rows in {"plain": docs.limit(50).withColumn("lang", F.lit(None).cast("string")), "empty": docs.limit(0)}.items():
        folder = str(tmp_path / name)
        rows.write.parquet(f"{folder}/documents.parquet")
        read_table(spark, sf_small, "labels").limit(0).write.parquet(f"{folder}/labels.parquet")
        read_table(spark, sf_small, "benchmark").limit(0).write.parquet(f"{folder}/benchmark.parquet")
        n = rows.count()
        assert reports.document_languages(spark, folder).where("lang_pred = 'und'").count() == n
        assert reports.document_quality(spark, folder).where("score = 0.5").count() == n
        assert reports.toxic_documents(spark, folder).count() == 0
        tokens = corpus_pipeline.run(spark, folder)
        assert tokens.where("NOT decodes").count() == 0 and (tokens.count() > 0) == (n > 0)


def test_pipeline_keeps_clean_documents_and_drops_leaks_and_copies(spark, sf_mid):
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, sf_mid).select("doc_id").collect()}
    leaks = {r["doc_id"] for r in reports.benchmark_leaks(spark, sf_mid).select("doc_id").distinct().collect()}
    copies = {r["doc_id"] for r in read_table(spark, sf_mid, "documents").groupBy("text").agg(F.max("doc_id").alias("doc_id"), F.count("*").alias("n")).where("n > 1").collect()}
    poor = {r["doc_id"] for r in reports.document_quality(spark, sf_mid).where("predicted = 0").collect()}
    total = read_table(spark, sf_mid, "documents").count()
    assert not kept & leaks and not kept & copies
    assert len(kept) > 0.95 * (total - len(leaks | copies | poor)) - 30
