"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents that share most of their shingles agree in most of their minhashes, the least hashes of
their sets. A table groups documents by a key of several minhashes, and only many tables find all
similar pairs. Tensoring makes the keys cheap: two small collections hold a few short groups of
minhashes each, and every pair of one group from each is a table. ``2 * GROUPS`` groups thus serve
``GROUPS ** 2`` tables.

Documents that meet in a table and agree in enough of their other minhashes form candidate groups. In
these, full shingle sets are compared, so similarity is exact; only whether a pair meets is left to chance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from basketflow.llm.components import connected_components
from basketflow.llm.workers import worker_state
from basketflow.session import new_work_dir

#: Groups in each of the two collections, and minhashes in a group. Pairs with a similarity of 0.85 meet in
#: one of the 64 tables with probability 0.9999, more similar ones with a higher one.
GROUPS, GROUP_SIZE = 8, 2
MINHASHES = 2 * GROUPS * GROUP_SIZE
#: Share of similar pairs that comparing minhashes may miss.
MISSED = 1e-6
#: Rows of one key that are compared side by side; of more, all are taken for candidates.
MOST_IN_KEY = 8_192
#: Shingles in a block: a larger candidate group is cut into blocks, and each pair of blocks is a task of its own.
BLOCK_SHINGLES = 3_000_000
#: Words whose hashes a worker keeps, and shingles hashed at once.
KEPT_WORDS, PIECE = 300_000, 50_000
MIX = np.uint64(0x9E3779B97F4A7C15)
TURNS = (np.random.default_rng(11).integers(0, 2**63, (2, MINHASHES), np.uint64) << np.uint64(1)) | np.uint64(1)
ONES = np.uint64(0x1111111111111111)


class WordHashes(dict):
    """64-bit hashes of words, each computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the different ``words``-word shingles of a text.

    ASCII letters are lower-cased, and words end at ASCII white space. Fewer words are one shingle; no words have none.
    """
    parts = text.encode().lower().split() if text else []
    if not parts:
        return np.zeros(0, np.uint64)
    known = worker_state("word_hashes", "", WordHashes)
    hashes = np.fromiter(map(known.__getitem__, parts), np.uint64, len(parts))
    width = min(words, len(parts))
    joined = np.full(len(parts) - width + 1, width, np.uint64)
    for k in range(width):
        joined = (joined ^ (joined >> np.uint64(31))) * MIX + hashes[k:len(parts) - width + 1 + k]
    return np.unique((joined ^ (joined >> np.uint64(29))) * MIX)


def minhashes(found: np.ndarray) -> np.ndarray:
    """The least value of a shingle set under each of the hash functions."""
    out = np.full(MINHASHES, np.iinfo(np.uint64).max)
    for at in range(0, len(found), PIECE):
        out = np.minimum(out, ((found[at:at + PIECE] ^ TURNS[0][:, None]) * TURNS[1][:, None]).min(1))
    return out


def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many minhashes sketches differ; a sketch holds four bits of each in two numbers."""
    x = a ^ b
    x = x | (x >> np.uint64(1))
    return np.bitwise_count((x | (x >> np.uint64(2))) & ONES).sum(-1)


def most_differing(similarity: float, bits: int = 4) -> int:
    """Of minhashes cut to some bits, how many differ in all but a share ``MISSED`` of the pairs of this similarity."""
    p, tail = (1 - similarity) * (1 - 2**-bits), 1.0
    for most in range(MINHASHES):
        tail -= math.comb(MINHASHES, most) * p**most * (1 - p) ** (MINHASHES - most)
        if tail <= MISSED:
            return most
    return MINHASHES


def spanning_links(sizes: list[int], near: Callable[[int, int, int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Positions of linked members, enough of them to keep together what the links connect.

    With one side, all pairs in it count; with two, the pairs across them. ``near(side, x, other, rest)``
    tells which members ``rest`` of ``other`` are linked with member ``x`` of ``side``. Members that are reached
    leave the search, so there are fewer links than members. Positions run through the sides one after the other.
    """
    offset, rest = [0, sizes[0]], [np.arange(n) for n in sizes]
    from_: list[int] = []
    to: list[int] = []
    while len(rest[0]):
        frontier = [(0, int(rest[0][0]))]
        rest[0] = rest[0][1:]
        while frontier:
            side, x = frontier.pop()
            other = side if len(sizes) == 1 else 1 - side
            if not len(rest[other]):
                continue  # the other side may still have members that link others to this one
            hit = near(side, x, other, rest[other])
            found = rest[other][hit].tolist()
            rest[other] = rest[other][~hit]
            from_ += [offset[side] + x] * len(found)
            to += [offset[other] + y for y in found]
            frontier += [(other, y) for y in found]
        if not len(rest[-1]):
            break
    return from_, to


def signatures(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """For each row its ``id``, the ``size`` and ``digest`` of its shingle set, its ``sketch`` and the hashed groups ``a`` and ``b`` of both collections."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"]]
            mins = np.array([minhashes(s) for s in sets], np.uint64).reshape(len(sets), MINHASHES)
            groups = mins.reshape(len(sets), 2 * GROUPS, GROUP_SIZE)
            keys = groups[..., 0]
            for k in range(1, GROUP_SIZE):
                keys = (keys ^ (keys >> np.uint64(31))) * MIX + groups[..., k]
            bits = (mins >> np.uint64(60)).reshape(len(sets), 2, MINHASHES // 2) << (np.arange(MINHASHES // 2, dtype=np.uint64) * np.uint64(4))
            sketch = np.bitwise_or.reduce(bits, axis=2).view(np.int64)
            keys = keys.view(np.int64)
            yield pd.DataFrame({
                "id": batch["id"], "size": [*map(len, sets)], "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "s": sketch[:, 0], "t": sketch[:, 1], "a": [*keys[:, :GROUPS]], "b": [*keys[:, GROUPS:]],
            })

    # Ids travel as text: pandas would turn a column of numbers with nulls into floating point.
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    signed = texts.mapInPandas(sign, "id string, size int, digest binary, s long, t long, a array<long>, b array<long>")
    return signed.withColumn("id", F.col("id").cast("long"))


def candidate_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` that connect all sets that share a key and may be similar, by their sketches.

    Rows of a key stream by in bounded pieces. A key with more rows than a piece holds has all of
    them linked, those of later pieces too: a few needless candidates do no harm, as full sets decide in the end.
    """
    most = most_differing(similarity)

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        large = None  # the key that had too many rows, and the one that stands for them
        for batch in batches:
            if large is not None:
                more = (batch["key"] == large[0]).to_numpy()
                yield pd.DataFrame({"a": batch["id"][more], "b": large[1]})
                batch = batch[~more]
            if not len(batch):
                continue
            key, id_, sketch = batch["key"].to_numpy(), batch["id"].to_numpy(), batch[["s", "t"]].to_numpy().view(np.uint64)
            if held is not None:
                key, id_, sketch = np.r_[held[0], key], np.r_[held[1], id_], np.r_[held[2], sketch]
            last = int(np.searchsorted(key, key[-1]))
            held = key[last:], id_[last:], sketch[last:]
            found = [pairs(key[:last], id_[:last], sketch[:last])]
            if len(held[0]) > MOST_IN_KEY:
                found.append(np.c_[held[1][1:], np.full(len(held[1]) - 1, held[1][0])])
                large, held = (held[0][0], held[1][0]), None
            yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])
        if held is not None:
            yield pd.DataFrame(pairs(*held), columns=["a", "b"])

    def pairs(key: np.ndarray, id_: np.ndarray, sketch: np.ndarray) -> np.ndarray:
        """Links within runs of equal keys: neighbours first, then whatever a larger run still needs."""
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, int)
        sizes = np.diff(np.r_[starts, len(key)])
        two = starts[sizes == 2]
        two = two[differing(sketch[two], sketch[two + 1]) <= most]
        found = [np.c_[id_[two], id_[two + 1]]]
        for at, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            ids, own = id_[at:at + n], sketch[at:at + n]
            a, b = spanning_links([n], lambda _, x, __, rest: differing(own[rest], own[x]) <= most)
            found.append(np.c_[ids[a], ids[b]] if a else np.zeros((0, 2), np.int64))
        return np.concatenate(found)

    keyed = sets.select("id", "s", "t", "b", F.posexplode("a").alias("i", "x")).select("id", "s", "t", "i", "x", F.posexplode("b").alias("j", "y"))
    rows = keyed.select(F.xxhash64("i", "j", "x", "y").alias("key"), "id", "s", "t")
    return rows.repartition("key").sortWithinPartitions("key").mapInPandas(meet, "a long, b long").distinct()


def similar_links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all similar sets within each ``group`` of ``members (group, id, size, text)``.

    Sets are similar if ``100 * intersection >= percent * union``.
    """
    blocks = members.groupBy("group").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = members.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    tasks = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "group", "id", "text", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        first = (group["block"] == group["i"]).to_numpy()
        parts = [group] if first.all() else [group[first], group[~first]]
        sides = [[shingle_set(t, words) for t in part["text"]] for part in parts]
        sizes = [np.array([*map(len, side)]) for side in sides]
        sketches = [np.array([minhashes(s) >> np.uint64(56) for s in side], np.uint8) for side in sides]
        least = MINHASHES - most_differing(percent / 100, bits=8)

        def near(side: int, x: int, other: int, rest: np.ndarray) -> np.ndarray:
            own, theirs = sizes[side][x], sizes[other][rest]
            out = (100 * np.minimum(own, theirs) >= percent * np.maximum(own, theirs)) & ((sketches[other][rest] == sketches[side][x]).sum(1) >= least)
            chosen = np.flatnonzero(out)
            for at in range(0, len(chosen), 1_000):
                some = chosen[at:at + 1_000]
                held = np.concatenate([sides[other][y] for y in rest[some].tolist()])
                place = np.minimum(np.searchsorted(sides[side][x], held), own - 1)
                both = np.add.reduceat(sides[side][x][place] == held, np.r_[0, np.cumsum(theirs[some])[:-1]], dtype=np.int64)
                out[some] = 100 * both >= percent * (own + theirs[some] - both)
            return out

        a, b = spanning_links([*map(len, sides)], near)
        ids = np.concatenate([part["id"].to_numpy() for part in parts])
        return pd.DataFrame({"a": ids[a], "b": ids[b]}) if a else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return tasks.groupBy("group", "i", "j").applyInPandas(compare, "a long, b long")


def minhash_components(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_shingles, component)`` for every row of ``docs``; the component is the smallest linked id.

    Documents are linked if their sets of ``words``-word shingles have a similarity of ``percent``
    per cent or more. Texts without words, null or empty, are linked with nothing. Equal sets count
    once in the search. Ids should be unique: rows that share one may be taken for linked. Rows without an
    id take part only through others with the same set. Other columns are ignored.
    """
    path = new_work_dir(docs.sparkSession, "minhash")
    signatures(docs, words, id_col, text_col).write.parquet(f"{path}/signatures")
    signed = docs.sparkSession.read.parquet(f"{path}/signatures")
    sets = signed.where("size > 0").groupBy("digest").agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("size", "s", "t", "a", "b")]).where("id IS NOT NULL")
    groups = connected_components(candidate_links(sets, percent / 100)).select(F.col("node").alias("id"), F.col("component").alias("group"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    members = groups.join(sets.select("id", "size"), "id").join(texts, "id")
    components = connected_components(similar_links(members, words, percent))
    found = sets.select("digest", "id").join(components.withColumnRenamed("node", "id"), "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    linked = signed.join(found.withColumnRenamed("digest", "same"), (F.col("digest") == F.col("same")) & (F.col("size") > 0), "left")
    return linked.select(F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "id").alias("component"))
