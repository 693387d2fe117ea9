"""Token ids of a corpus in compressed binary shards with random access.

A shard holds the ids of consecutive documents as a Re-Pair grammar: frequent pairs of
neighbouring ids are replaced by new symbols, again and again, and each rule records its two
parts and how many ids it stands for. With these lengths any range of ids is decoded by itself.

Shards are rows of a Parquet table, one binary value each, so that Spark's writers commit them and
any file system that Spark knows can hold them. Layout of a value, all little-endian: six 64-bit
integers (format version, documents, ids, grammar base, rules, symbols), then the document ids
(64-bit), the end of each document in the shard's ids (64-bit), the two parts and the length of
each rule (32-bit each), and the symbols (32-bit) as four planes of bytes of equal weight, which
later compression favours.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.llm.bpe import SPACE, by_size
from basketflow.llm.workers import read_bytes, worker_state

FORMAT = 1
#: Ids after which a shard is closed; a longer document makes a longer shard.
SHARD_IDS = 1 << 20
#: Pairs are replaced until none occurs so often. The count a pair needs starts higher and halves from round to round.
PAIR_COUNT = 8
#: Word runs kept per worker, some 200 bytes each.
CACHED_RUNS = 800_000
RUNS = re.compile(f"[^{SPACE}]+")
SHARD_SCHEMA = "part int, shard int, start long, first_doc long, n_docs long, n_ids long, payload binary"


@dataclass
class Grammar:
    """Symbols below ``base`` are ids; ``base + r`` stands for ``rules[r]``, which is ``lengths[r]`` ids long."""

    base: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        return np.where(symbols < self.base, 1, np.r_[self.lengths, 1][np.maximum(symbols - self.base, -1)])

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that the symbols stand for."""
        while len(symbols) and (symbols >= self.base).any():
            pair = symbols >= self.base
            at = np.cumsum(1 + pair) - 1 - pair
            out = np.empty(len(symbols) + int(pair.sum()), np.int64)
            parts = self.rules[symbols[pair] - self.base]
            out[at[~pair]] = symbols[~pair]
            out[at[pair]], out[at[pair] + 1] = parts[:, 0], parts[:, 1]
            symbols = out
        return symbols

    def range(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop``, expanding only the symbols that cover them."""
        ends = np.cumsum(self.sizes(self.symbols))
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skip = start - (int(ends[first - 1]) if first else 0)
        return self.expand(self.symbols[first:last])[skip:skip + stop - start]


def repair(ids: np.ndarray) -> Grammar:
    """Compress ids by replacing frequent pairs, those that occur most often first."""
    base = int(ids.max(initial=0)) + 1
    symbols, rules, lengths = ids.astype(np.int64), [], np.ones(base, np.int64)
    least = max(PAIR_COUNT, len(ids) >> 7)
    while True:
        last, least = least == PAIR_COUNT, max(PAIR_COUNT, least // 2)
        # Most pairs are rare: count hashes first and only look closely where a frequent pair can be.
        hashed = (symbols[:-1] * 40503 ^ symbols[1:]) & 0xFFFFF
        at = np.flatnonzero((np.bincount(hashed, minlength=1 << 20) >= least)[hashed])
        pairs, which, count = np.unique(symbols[at] << 32 | symbols[at + 1], return_inverse=True, return_counts=True)
        frequent = count >= least
        if not frequent.any():
            if last:
                break
            continue
        number = np.cumsum(frequent) - 1 + len(lengths)
        at, new = at[frequent[which]], number[which][frequent[which]]
        # Of pairs that overlap, every second one of a run is taken.
        place = np.arange(len(at))
        run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, place, 0))
        taken = (place - run_start) % 2 == 0
        chosen = pairs[frequent]
        parts = np.stack([chosen >> 32, chosen & 0xFFFFFFFF], 1)
        rules.append(parts)
        lengths = np.r_[lengths, lengths[parts].sum(1)]
        symbols[at[taken]] = new[taken]
        keep = np.ones(len(symbols), bool)
        keep[at[taken] + 1] = False
        symbols = symbols[keep]
    return Grammar(base, np.concatenate(rules) if rules else np.zeros((0, 2), np.int64), lengths[base:], symbols)


def pack_shard(doc_ids: list[int], documents: list[np.ndarray]) -> bytes:
    """The binary value of a shard."""
    ends = np.cumsum([len(d) for d in documents])
    g = repair(np.concatenate(documents))
    head = np.array([FORMAT, len(doc_ids), ends[-1], g.base, len(g.rules), len(g.symbols)], "<i8")
    planes = np.ascontiguousarray(g.symbols.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return b"".join([head.tobytes(), np.array(doc_ids, "<i8").tobytes(), ends.astype("<i8").tobytes(), g.rules.astype("<u4").tobytes(), g.lengths.astype("<u4").tobytes(), planes.tobytes()])


def open_shard(payload: bytes) -> tuple[np.ndarray, np.ndarray, Grammar]:
    """Document ids, their ends and the grammar of a shard."""
    version, docs, _, base, rules, symbols = (int(x) for x in np.frombuffer(payload, "<i8", 6))
    if version != FORMAT:
        raise ValueError(f"unknown shard format {version}")
    at = 48
    doc_ids = np.frombuffer(payload, "<i8", docs, at)
    ends = np.frombuffer(payload, "<i8", docs, at := at + 8 * docs)
    parts = np.frombuffer(payload, "<u4", 2 * rules, at := at + 8 * docs).reshape(-1, 2).astype(np.int64)
    lengths = np.frombuffer(payload, "<u4", rules, at := at + 8 * rules).astype(np.int64)
    planes = np.frombuffer(payload, np.uint8, 4 * symbols, at + 4 * rules).reshape(4, -1)
    return doc_ids, ends, Grammar(base, parts, lengths, np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64))


def word_encoder(spec: bytes):
    """A function from texts to ids, equal to the tokenizer's own encoding of the whole texts.

    For tokenizers that drop white space between words, so that words can be encoded by
    themselves and kept. Words are encoded by the ``tokenizers`` library.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
    from tokenizers import Tokenizer

    tokenizer = worker_state("tokenizer", spec, lambda: Tokenizer.from_str(spec.decode()))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache: dict[str, list[int]] = worker_state("tokenizer_runs", spec, dict)

    def encode(texts: list[str]) -> Iterator[np.ndarray]:
        for group in by_size(texts):
            parts = [RUNS.findall(t) for t in group]
            runs = set().union(*parts)
            new = [*(runs - cache.keys())]
            if len(cache) + len(new) > CACHED_RUNS:
                cache.clear()
                new = [*runs]
            for at in range(0, len(new), 10_000):
                some = new[at:at + 10_000]
                cache.update(zip(some, (tuple(e.ids) for e in tokenizer.encode_batch_fast(some, add_special_tokens=False))))
            for words in parts:
                yield np.fromiter(chain.from_iterable(map(cache.__getitem__, words)), np.int64)

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all documents, each followed by ``end_id``, as shards in ascending id order.

    ``path`` must be new. Null texts count as empty. Documents with the same id follow each other,
    ordered by text; rows without an id are left out, as nothing could find them again. Each shard
    row says in ``start`` how many ids its part holds before it; parts follow each other by number.
    """
    spec = read_bytes(tokenizer_path)

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, shard, start = TaskContext.get().partitionId(), 0, 0
        encode = word_encoder(spec)
        ids: list[int] = []
        held: list[np.ndarray] = []
        size = 0

        def close() -> pd.DataFrame:
            return pd.DataFrame([(part, shard, start, ids[0], len(ids), size, pack_shard(ids, held))], columns=["part", "shard", "start", "first_doc", "n_docs", "n_ids", "payload"])

        for batch in batches:
            for doc, found in zip(batch["id"].tolist(), encode(batch["text"].tolist())):
                ids.append(doc)
                held.append(np.append(found, end_id))
                size += len(found) + 1
                if size >= SHARD_IDS:
                    yield close()
                    shard, start, ids, held, size = shard + 1, start + size, [], [], 0
        if ids:
            yield close()

    ordered = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
        .repartitionByRange("id").sortWithinPartitions("id", "text")
    )
    ordered.mapInPandas(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in token files; ``start`` counts the ids of all documents before it."""
    return _read(spark, path, "doc_id long, start long, ids array<int>", lambda ids: ids.astype(np.int32))


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document; the checksum is that of the ids as little-endian 32-bit integers."""
    import zlib

    return _read(spark, path, "doc_id long, start long, n_tokens long, ids_crc32 long", lambda ids: (len(ids), zlib.crc32(ids.astype("<u4").tobytes())))


def _read(spark: SparkSession, path: str, schema: str, result) -> DataFrame:
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One number per written part, so this fits the driver whatever the corpus.
    sizes = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    before = dict(zip((r["part"] for r in sizes), np.cumsum([0, *(r["n"] for r in sizes)]).tolist()))
    names = [x.split()[0] for x in schema.split(", ")]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, start, payload in zip(batch["part"], batch["start"], batch["payload"]):
                doc_ids, ends, grammar = open_shard(payload)
                ids = grammar.expand(grammar.symbols)
                starts = np.r_[0, ends[:-1]]
                found = (result(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist()))
                rows = [(d, s, *(r if isinstance(r, tuple) else (r,))) for d, s, r in zip(doc_ids.tolist(), (starts + before[part] + start).tolist(), found)]
                yield pd.DataFrame(rows, columns=names)

    return shards.select("part", "start", "payload").mapInPandas(decode, schema)
