"""Trained classifiers by held-out accuracy, and chat templates by exact round trips."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from basketflow.llm import chat, reports
from basketflow.llm.toxicity import FLAG_SCORE, toxicity, train_chain
from basketflow.sources.tables import read_table


def test_languages_of_unseen_documents(spark, sf_mid):
    truth = read_table(spark, sf_mid, "documents").select("doc_id", "lang")
    held = reports.document_languages(spark, sf_mid).where("held_out").join(truth, "doc_id")
    right, accepted = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert right > 0.98 and accepted > 0.98


def test_quality_of_unseen_documents(spark, sf_mid):
    truth = read_table(spark, sf_mid, "labels").select("doc_id", "quality")
    held = reports.document_quality(spark, sf_mid).where("held_out").join(truth, "doc_id")
    assert held.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_toxicity_chain_finds_the_words_that_matter(spark):
    # Made-up documents; "grr" stands for an insult.
    rows = [(i, f"text number {i % 17} about thing {i % 23}" + (" Grr!" if i % 4 == 0 else ""), int(i % 4 == 0), int(i % 8 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad int, worse int")
    chain = train_chain(docs, ["bad", "worse"])
    new = spark.createDataFrame([(1, "some GRR here"), (2, "a kind word"), (3, None), (4, "")], "doc_id long, text string")
    got = {r["doc_id"]: r["p"]["bad"] >= FLAG_SCORE for r in new.select("doc_id", toxicity(F.col("text"), chain).alias("p")).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


# Made-up turns with control strings, backslashes, nulls and a repeated turn.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "\\<|end|>\\\\<s"), (1, 1, "assistant", "\\<|end|>\\\\<s"),
    (2, 1, "assistant", None), (2, 0, None, "hi"), (3, None, "user", ""), (4, 0, "assistant", "long " * 1000),
]


@pytest.mark.parametrize("piece_chars", [50, 1_000_000])
def test_formatted_turns_read_back(spark, piece_chars):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    rows = sorted(chat.format_conversations(turns, piece_chars=piece_chars).collect(), key=lambda r: (r["conv_id"], r["piece"]))
    for conv in (1, 2, 3, 4):
        pieces = [r for r in rows if r["conv_id"] == conv]
        want = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS if c == conv)
        assert [*chat.read_turns(p["text"] for p in pieces)] == [(r, x) for _, r, x in want]
        learned = "".join(chat.unescape(p["text"][s["start"]:s["end"]]) for p in pieces for s in p["loss"])
        assert learned == "".join(x for _, r, x in want if r == "assistant")
    digests = {r["conv_id"]: r for r in chat.conversation_digests(turns).collect()}
    assert digests[2]["turns_sha256"] == hashlib.sha256(b"\nhi\nassistant\n\n").hexdigest() and digests[1]["n_turns"] == 3
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_templates_fold_constants_and_refuse_python():
    assert chat.parse("a{{ 'b' + 'c' }}{% if 1 == 2 %}no{% else %}d{% endif %}") == [("text", "abcd")]
    run = chat.compile_template("{% for m in ms %}{% if loop.first %}>{% elif m.x == 'q' %}?{% endif %}{{ m.x | upper }}{% endfor %}")
    assert "".join(t for t, _ in run({"ms": [{"x": "p"}, {"x": "q"}, {"x": "r"}]})) == ">P?QR"
    for bad in ("{{ f() }}", "{{ [x for x in y] }}", "{{ x | eval }}", "{% while x %}", "{% if x %}"):
        with pytest.raises(ValueError):
            chat.parse(bad)
