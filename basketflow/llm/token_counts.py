"""Token counts of documents without encoding them.

The vocabulary has no piece with a space after another character and none with a line break, so
the tokens of a text are those of its pre-tokens (spaces and the word behind them, or one line
break). A count is a sum of two lookups. The first table is broadcast: the token counts of the
words that begin a vocabulary piece. A vocabulary holds the strings that were most frequent
where it was made, so this table is small and bounded, and needs no pass over the documents.
Pre-tokens that it lacks are encoded once per worker and stay in a bounded cache there. No
pre-token is ever shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession, functions as F

from basketflow.llm.workers import read_bytes, worker_state

SPACE_MARK = "▁"
PRE_TOKEN = re.compile(" *[^ \n]+| +|\n")
#: Pre-tokens kept per worker, at some 150 bytes each, and characters counted between two looks at the cache.
CACHED = 1_000_000
CHUNK_CHARS = 2_000_000


def load_pieces(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The processor of a BPE model whose pieces allow counting by pre-token; other models raise."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.vocab_size())]
    if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}|\n", p) for p in pieces) or processor.encode("a  b") == processor.encode("a b"):
        raise ValueError("tokens of this model reach across words; count them by encoding whole texts")
    return processor


def count_pre_tokens(processor: sentencepiece.SentencePieceProcessor, words: list[str]) -> list[int]:
    """Tokens of each pre-token. A line break before it keeps the model from adding a space; both are taken off again."""
    return [len(ids) - 2 for ids in processor.encode(["\n" + w for w in words], num_threads=1)]


def frequent_lengths(model: bytes) -> dict[str, int]:
    """Token counts of the pre-tokens that a vocabulary holds as word beginnings, at most one per piece."""
    processor = load_pieces(model)
    words = [p.replace(SPACE_MARK, " ") for p in map(processor.id_to_piece, range(processor.vocab_size())) if p.startswith(SPACE_MARK)]
    return dict(zip(words, count_pre_tokens(processor, words)))


def token_count(spark: SparkSession, text: Column, model_path: str) -> Column:
    """Number of tokens (long) of a text column under a sentencepiece model; null texts count as empty, with 0 tokens."""
    model = read_bytes(model_path)
    frequent = spark.sparkContext.broadcast(frequent_lengths(model))

    @F.pandas_udf("long")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = worker_state("pieces", model, lambda: load_pieces(model))
        cache: dict[str, int] = worker_state("piece_lengths", model, dict)
        known = frequent.value
        for batch in batches:
            out = np.zeros(len(batch), np.int64)
            waiting: list[tuple[int, list[str]]] = []
            size = 0
            for i, text in enumerate(batch):
                if text:
                    waiting.append((i, PRE_TOKEN.findall(" " + text.replace(SPACE_MARK, " "))))  # the model reads its mark as a space
                    size += len(text)
                if size >= CHUNK_CHARS or i == len(batch) - 1:
                    new = set().union(*(words for _, words in waiting)) - known.keys()
                    missing = new - cache.keys()
                    if len(cache) + len(missing) > CACHED:
                        cache.clear()
                        missing = new
                    missing = [*missing]
                    cache.update(zip(missing, count_pre_tokens(processor, missing)))
                    for k, words in waiting:
                        out[k] = sum([known[w] if w in known else cache[w] for w in words])
                    waiting, size = [], 0
            yield pd.Series(out)

    return convert(text)
