"""Encoding, counting and storing tokens, against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import uuid
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketflow.llm.bpe import ByteBpe, bpe_decode, bpe_encode
from basketflow.llm.token_counts import token_count
from basketflow.llm.token_files import open_shard, pack_shard, read_token_files, repair, token_file_index, write_token_files
from basketflow.session import checkpoint_root

# Made-up texts: odd white space, the mark that stands for a space in vocabularies, special strings, many scripts, an empty one and a very long one.
TEXTS = [
    None, "", " ", "a  b\n\nc \n d\t", "It's 42 naïve words, isn't it?", "x<|endoftext|>y </s>", "日本語　テスト 🙂", "aaaaaaaa aaaaaaa",
    "the same", "the same", "é   %%%&&&", "word soup " * 20_000,
    "a▁ b ▁▁  c▁\n▁ d",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_trie_encoding_equals_the_library(vocabulary_dir):
    path = os.path.join(vocabulary_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, "rb") as f:
        bpe = ByteBpe(f.read())
    rng = random.Random(5)
    parts = ["a", "th", "in", "ing", " ", "  ", "\n", "é", "'s", "1", "%%", "<|endoftext|>", "日", "\x1c", "\x85", "　"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(5_000)]
    want = library.encode_batch(texts, add_special_tokens=False)
    got = bpe.encode(texts)
    assert [g.tolist() for g in got] == [w.ids for w in want]
    assert [bpe.decode(g) for g in got] == [library.decode(w.ids, skip_special_tokens=False) for w in want]


def test_encoded_column_decodes_to_the_text(docs, vocabulary_dir):
    path = os.path.join(vocabulary_dir, "byte_bpe_50k.json")
    encoded = docs.select("doc_id", bpe_encode(F.col("text"), path).alias("ids"))
    got = {r["doc_id"]: r["text"] for r in encoded.select("doc_id", bpe_decode(F.col("ids"), path).alias("text")).collect()}
    assert got == {i: t or "" for i, t in enumerate(TEXTS)}


def test_token_counts_equal_the_library(spark, docs, vocabulary_dir):
    path = os.path.join(vocabulary_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r["doc_id"]: r["n"] for r in docs.select("doc_id", token_count(spark, F.col("text"), path).alias("n")).collect()}
    assert got == {i: len(library.encode(t or "")) for i, t in enumerate(TEXTS)}


def test_token_files_read_back_in_order(spark, docs, vocabulary_dir):
    path = os.path.join(vocabulary_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    files = f"{checkpoint_root(spark)}/files-{uuid.uuid4().hex[:8]}"
    write_token_files(docs.orderBy(F.desc("doc_id")), files, path, end_id=1)
    want, start = {}, 0
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        want[i] = (start, ids)
        start += len(ids)
    assert {r["doc_id"]: (r["start"], list(r["ids"])) for r in read_token_files(spark, files).collect()} == want
    sums = {r["doc_id"]: r["ids_crc32"] for r in token_file_index(spark, files).collect()}
    assert sums == {i: zlib.crc32(np.array(ids, "<u4").tobytes()) for i, (_, ids) in want.items()}


def test_empty_token_files(spark, docs, vocabulary_dir):
    files = f"{checkpoint_root(spark)}/files-{uuid.uuid4().hex[:8]}"
    write_token_files(docs.limit(0), files, os.path.join(vocabulary_dir, "word_bpe_49k.json"), end_id=1)
    assert token_file_index(spark, files).count() == 0


def test_grammar_is_smaller_and_reads_any_range():
    ids = np.tile(np.array([5, 6, 7, 5, 6, 8, 8, 8]), 500)
    grammar = repair(ids)
    assert len(grammar.symbols) < len(ids) / 2 and (grammar.expand(grammar.symbols) == ids).all()
    for start, stop in ((0, 1), (3, 90), (1234, 1235), (3990, 4000), (0, 4000)):
        assert (grammar.range(start, stop) == ids[start:stop]).all()
    doc_ids, ends, _ = open_shard(pack_shard([3, 9], [ids[:10], ids[10:]]))
    assert doc_ids.tolist() == [3, 9] and ends.tolist() == [10, 4000]


def test_no_frequent_pair_is_left_in_a_large_shard():
    rng = np.random.default_rng(4)
    ids, passage = rng.integers(0, 50_000, 1 << 20), rng.integers(0, 50_000, 100)
    for at in range(0, 20_000, 1_000):
        ids[at:at + 100] = passage
    grammar = repair(ids)
    assert (grammar.expand(grammar.symbols) == ids).all()
    assert np.unique(grammar.symbols[:-1] << 32 | grammar.symbols[1:], return_counts=True)[1].max() < 8
