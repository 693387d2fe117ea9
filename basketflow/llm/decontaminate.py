"""Benchmark passages inside documents, found despite edits.

Texts are sequences of words without case and punctuation. The CGK embedding turns edit distance
into Hamming distance: a pointer walks along the words, gives out the word it stands on at every
step, and moves on or stays by a random bit of that word. After an insertion or deletion two
walks soon fall into step again. Locality-sensitive hashing samples a few steps in a row: an item
and a document window that agree in them become a candidate.

However the edits of a passage are spread, they leave a run of words untouched whose least length
follows from the length of the item. Walks start at every word of an item, are short enough to
stay inside such a run often, and are repeated with other random bits until the target recall is
reached for the worst spread. Every candidate's item-sized window is then compared exactly, by
word edit distance.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from basketflow.llm.subwords import Features

WORDS = Features(letters_only=True, sizes=(), digits=True)
#: Longest untouched run that walks are made for; longer walks would need more repetitions.
LONGEST_RUN = 4
#: Edited share of an item's words up to which a passage counts, and the share of such passages to find.
EDIT_SHARE = 0.2
RECALL = 0.99
#: Items sent to the executors together; a larger benchmark takes several passes within the same scan.
ITEMS = 10_000
#: Words searched at once.
CHUNK_WORDS = 300_000
#: Candidates compared side by side.
CANDIDATES = 2_000
#: Bits of a lookup table for each walk in it, at least: one key in so many passes by chance.
BITS_PER_WALK = 32
#: Follows every text, so that no walk gets into the next one.
PAD = np.zeros(2 * LONGEST_RUN, np.uint64)


def turned(words: np.ndarray, repetition: int) -> np.ndarray:
    """The words' random bits for one repetition; in repetition 0 all are set, and walks go from word to word."""
    if not repetition:
        return np.full(len(words), np.iinfo(np.uint64).max)
    odd = np.uint64((0x9E3779B97F4A7C15 * (2 * repetition + 1)) % (1 << 64))
    mixed = (words ^ (words >> np.uint64(31))) * odd
    return mixed ^ (mixed >> np.uint64(29))


def key_table(keys: np.ndarray) -> np.ndarray:
    """A table of bits that tells which keys can't be among the given ones."""
    bits = max(3, (BITS_PER_WALK * len(keys)).bit_length())
    there = np.zeros(1 << bits, bool)
    there[(keys * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)] = True
    return np.packbits(there, bitorder="little")


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key, whether the table may hold it."""
    place = (keys * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - 2 - len(table).bit_length())
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def mixed_key(key: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The key after one more sampled word."""
    key = (key ^ words) * np.uint64(0xFF51AFD7ED558CCD)
    return key ^ (key >> np.uint64(32))


def walk(words: np.ndarray, start: np.ndarray, bits: np.ndarray, steps: int, tables: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of walks from each start, the starts they belong to, and where they end.

    With ``tables`` (per step, which keys any item has) walks that can't match any more are given
    up early. The first step is taken as looked up already.
    """
    at, key = start, mixed_key(np.uint64(0), words[start])
    for step in range(1, steps):
        at = at + ((bits[at] >> np.uint64(step)) & np.uint64(1)).astype(np.int64)
        key = mixed_key(key, words[at])
        if tables is not None:
            kept = may_hold(tables[step], key)
            start, at, key = start[kept], at[kept], key[kept]
    return key, start, at


def untouched_run(size: int, edit_share: float) -> int:
    """Words in a row that stay untouched in an item of ``size`` words, wherever the edits are; ``LONGEST_RUN`` at most."""
    edits = int(size * edit_share)
    return max(1, min(LONGEST_RUN, -(-(size - edits) // (edits + 1))))


def walks_for(run: int, edited: bool, recall: float) -> tuple[int, int, range]:
    """For an untouched run: the steps of a walk, the moves that it must make at least, and the repetitions.

    Walks with fewer moves see one or two words only, which occur in too many places. An item that
    must be found unedited needs no random walks.
    """
    if not edited or run == 1:
        return run, run - 1, range(1)
    last, least = 2 * (run - 1), max(1, run - 2)
    inside = sum(math.comb(last, moves) for moves in range(least, run)) / 2**last
    return last + 1, least, range(1, 1 + math.ceil(math.log(1 - recall) / math.log(1 - inside)))


@dataclass
class Walks:
    """Sampled walks of some items for one repetition, sorted by key."""

    repetition: int
    steps: int
    tables: list[np.ndarray]
    keys: np.ndarray
    members: np.ndarray
    starts: np.ndarray


@dataclass
class ItemIndex:
    """Items of a benchmark and their walks."""

    ids: list[int]
    words: list[np.ndarray]
    edit_share: float
    walks: list[Walks]


def build_index(items: list[tuple[int, str | None]], edit_share: float = EDIT_SHARE, recall: float = RECALL) -> ItemIndex:
    """Index items given as (id, text). Items without a word can't be found and are left out."""
    found = [(i, WORDS.hashes(text or "")) for i, text in items]
    found = [(i, w) for i, w in found if len(w)]
    index = ItemIndex([i for i, _ in found], [w for _, w in found], edit_share, [])
    kinds = [(untouched_run(len(w), edit_share), int(len(w) * edit_share) > 0) for w in index.words]
    for run, edited in sorted({*kinds}):
        group = [k for k, kind in enumerate(kinds) if kind == (run, edited)]
        sizes = np.array([len(index.words[k]) for k in group])
        joined = np.concatenate([*(index.words[k] for k in group), PAD])
        ends = np.repeat(np.cumsum(sizes), sizes)
        members, starts = np.repeat(group, sizes), np.arange(len(ends)) - ends + np.repeat(sizes, sizes)
        steps, least, repetitions = walks_for(run, edited, recall)
        for r in repetitions:
            bits = turned(joined, r)
            _, start, at = walk(joined, np.arange(len(ends)), bits, steps)
            start = start[(at < ends) & (at - start >= least)]
            tables = []
            for n in range(1, steps + 1):
                keys, _, _ = walk(joined, start, bits, n)
                tables.append(key_table(keys))
            order = np.argsort(keys, kind="stable")
            index.walks.append(Walks(r, steps, tables, keys[order], members[start][order], starts[start][order]))
    return index


def best_windows(items: list[np.ndarray], texts: list[np.ndarray], most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item and its text, the fewest word edits between the item and any part of the text, and where that part ends.

    One dynamic program for all of them: a row for each word of the items, side by side. Edits
    never get fewer from row to row, so pairs with more than ``most`` leave early; their results
    only say that they have more.
    """
    size, width = np.array([*map(len, items)]), np.array([*map(len, texts)])
    item, text = np.zeros((len(items), size.max()), np.uint64), np.zeros((len(items), width.max()), np.uint64)
    for k, (a, b) in enumerate(zip(items, texts)):
        item[k, :len(a)], text[k, :len(b)] = a, b
    place = np.arange(text.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(items), len(place)), np.int32)
    edits, end = most + 1, np.zeros(len(items), np.int64)
    left = np.arange(len(items))
    for k in range(item.shape[1]):
        new = row + 1
        np.minimum(new[:, 1:], row[:, :-1] + (text != item[:, k:k + 1]), out=new[:, 1:])
        row = np.minimum.accumulate(new - place, axis=1) + place
        ended = size[left] == k + 1
        if ended.any():
            last = np.where(place > width[left[ended], None], np.iinfo(np.int32).max, row[ended])
            edits[left[ended]], end[left[ended]] = last.min(1), last.argmin(1)
        if ended.any() or k % 4 == 3:
            stay = ~ended & (row.min(1) <= most[left])
            left, row, item, text = left[stay], row[stay], item[stay], text[stay]
            if not len(left):
                break
    return edits, end


def search(texts: list[np.ndarray], index: ItemIndex) -> list[list[tuple[int, int, int, int]]]:
    """For each text (word hashes), its passages as (item id, first word, end word, edits).

    Of overlapping passages of one item only the best is given.
    """
    if not index.walks:
        return [[] for _ in texts]
    words = np.concatenate([x for t in texts for x in (t, PAD)])
    sizes = np.array([*map(len, texts)])
    ends = np.cumsum(sizes + len(PAD))
    first_key = mixed_key(np.uint64(0), words[:-len(PAD)])  # the same in every repetition
    lengths = np.array([*map(len, index.words)])
    # A candidate is one number made of the item and the place where it would start; texts lie so far apart that places differ.
    longest = int(lengths.max())
    origin = np.cumsum(sizes + longest) - sizes
    found = [np.zeros(0, np.int64)]
    for r, same in groupby(sorted(index.walks, key=lambda w: w.repetition), lambda w: w.repetition):
        bits = turned(words, r)
        for walks in same:
            key, at, _ = walk(words, np.flatnonzero(may_hold(walks.tables[0], first_key)), bits, walks.steps, walks.tables)
            first = np.searchsorted(walks.keys, key, "left")
            count = np.searchsorted(walks.keys, key, "right") - first
            hit = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
            text = np.searchsorted(ends, at, "right")
            place = np.repeat(at - (ends - sizes - len(PAD))[text] + origin[text], count) - walks.starts[hit]
            found.append(np.unique(place * len(lengths) + walks.members[hit]))
    place, member = np.divmod(np.unique(np.concatenate(found)), len(lengths))
    text = np.searchsorted(origin + sizes, place, "right")
    most = (lengths * index.edit_share).astype(np.int64)[member]
    low = np.maximum(0, place - origin[text] - most)
    high = np.minimum(sizes[text], place - origin[text] + lengths[member] + most)
    fits = np.flatnonzero(high - low >= lengths[member] - most)
    fits = fits[np.argsort(lengths[member[fits]], kind="stable")]  # compared side by side, items of one length waste no room
    verified: set[tuple[int, int, int, int, int]] = set()  # text, item, edits, first and end word
    for at in range(0, len(fits), CANDIDATES):
        chosen = fits[at:at + CANDIDATES]
        some = [*zip(*(x[chosen].tolist() for x in (text, member, low, high, most)))]
        edits, end = best_windows([index.words[m] for _, m, *_ in some], [texts[t][low:high] for t, _, low, high, _ in some], most[chosen])
        some = [(*c, int(n), int(e)) for c, n, e in zip(some, edits, end) if n <= c[4]]
        if some:
            _, back = best_windows([index.words[c[1]][::-1] for c in some], [texts[c[0]][c[2]:c[2] + c[6]][::-1] for c in some], np.array([c[4] for c in some]))
            for (t, m, begin, _, _, n, e), length in zip(some, back.tolist()):
                verified.add((t, m, n, begin + e - length, begin + e))
    passages: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
    for (t, m), same in groupby(sorted(verified), lambda v: v[:2]):
        kept: list[tuple[int, int, int]] = []  # in the order of their places, so that only neighbours can overlap
        for _, _, n, begin, end in same:
            k = bisect(kept, (begin,))
            if (k == 0 or kept[k - 1][1] <= begin) and (k == len(kept) or end <= kept[k][0]):
                kept.insert(k, (begin, end, n))
        passages[t] += [(index.ids[m], *where) for where in kept]
    return passages


def benchmark_passages(text: Column, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", edit_share: float = EDIT_SHARE, recall: float = RECALL) -> Column:
    """Array of the benchmark passages that a text column holds: ``item_id``, ``first_word``, ``end_word`` and ``edits``.

    A text that holds an item several times has a passage for each, and passages of one item don't overlap.
    Null and empty texts hold none. A benchmark without items gives empty arrays. Repeated items
    are each reported. Items with a null id are left out.
    """
    schema = "array<struct<item_id: bigint, first_word: int, end_word: int, edits: int>>"

    def matches(index: ItemIndex) -> Column:
        @F.pandas_udf(schema)
        def convert(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            names = ("item_id", "first_word", "end_word", "edits")
            for batch in batches:
                out: list = []
                held: list[np.ndarray] = []
                size = 0
                for i, text in enumerate(batch):
                    held.append(WORDS.hashes(text or ""))
                    size += len(held[-1])
                    if size >= CHUNK_WORDS or i == len(batch) - 1:
                        out += [[dict(zip(names, m)) for m in found] for found in search(held, index)]
                        held, size = [], 0
                yield pd.Series(out, dtype=object)

        return convert(text)

    columns, items = [], []
    rows = benchmark.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col)
    for row in rows.toLocalIterator():
        items.append((row[0], row[1]))
        if len(items) == ITEMS:
            columns.append(matches(build_index(items, edit_share, recall)))
            items = []
    if items:
        columns.append(matches(build_index(items, edit_share, recall)))
    return F.concat(*columns) if len(columns) > 1 else columns[0] if columns else F.array().cast(schema)
