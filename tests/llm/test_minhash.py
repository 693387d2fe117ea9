"""Near duplicates by shingle sets against brute force, on real tables and on odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketflow.llm import minhash
from basketflow.llm.minhash import minhash_components
from basketflow.sources.tables import read_table


def brute_force(rows, words, percent):
    """Set size and component of each id by comparing all documents that share a shingle."""
    sets = {}
    for i, text in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = defaultdict(list)
    for i in sorted(sets):
        for j, both in Counter(j for s in sets[i] for j in holders[s]).items():
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(s), find(i)) for i, s in sets.items()}


def found(docs, **options):
    return {r["doc_id"]: (r["n_shingles"], r["component"]) for r in minhash_components(docs, **options).collect()}


def test_documents_equal_brute_force(spark, sf_mid):
    docs = read_table(spark, sf_mid, "documents")
    assert found(docs, words=3, percent=85) == brute_force(docs.select("doc_id", "text").collect(), 3, 85)


@pytest.mark.parametrize("small", [False, True])
def test_near_copies_short_and_empty_texts(spark, monkeypatch, small):
    if small:  # many blocks and cut keys must not change the result
        monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 3_000)
        monkeypatch.setattr(minhash, "MOST_IN_KEY", 20)
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(3000)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one  two\n", "One Two three", "é Z", "É z"]
    for _ in range(6):  # groups of near copies, some of them close to the limit
        base = rng.choices(vocabulary, k=150)
        for _ in range(40):
            copy = list(base)
            for at in rng.sample(range(150), rng.randrange(7)):
                copy[at] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = [(1000 - i, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string")
    assert found(docs, words=3, percent=85) == brute_force([r[:2] for r in rows], 3, 85)


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (2**60 + 1, "a b c d"), (None, "x y z")], "doc_id long, text string")
    got = sorted((r["component"] or 0, r["doc_id"] or 0) for r in minhash_components(docs, words=3, percent=85).collect())
    assert got == [(0, 0), (4, 0), (4, 4), (4, 2**60 + 1)]
    assert minhash_components(docs.limit(0)).count() == 0


def test_table_keys_meet_as_often_as_promised():
    rng = np.random.default_rng(1)
    met = 0
    for _ in range(2000):  # pairs with a similarity of 0.85
        pool = rng.integers(0, 2**63, 200, np.uint64)
        a, b = (minhash.minhashes(np.r_[pool[:170], own]).reshape(-1, minhash.GROUP_SIZE) for own in (pool[170:185], pool[185:]))
        same = (a == b).all(1)
        met += bool(same[:minhash.GROUPS].any() and same[minhash.GROUPS:].any())
    assert met >= 1996


def test_a_used_up_side_still_links_the_members_of_the_other():
    near = {(0, 1), (1, 0)}  # every member of one side is linked with the single one of the other
    a, b = minhash.spanning_links([3, 1], lambda side, x, other, rest: np.full(len(rest), (side, other) in near))
    assert {frozenset(link) for link in zip(a, b)} == {frozenset((x, 3)) for x in range(3)}


def test_a_key_longer_than_a_piece_links_the_rows_of_every_piece(spark, monkeypatch):
    monkeypatch.setattr(minhash, "MOST_IN_KEY", 4)
    monkeypatch.setattr(minhash, "differing", lambda a, b: np.where((a == b).all(-1), 0, 99))
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        sets = spark.createDataFrame([(i, i % 7, 0, [1], [1]) for i in range(13)], "id long, s long, t long, a array<long>, b array<long>")
        links = [tuple(r) for r in minhash.candidate_links(sets, 0.85).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    reached = {links[0][0]}
    for _ in links:
        reached |= {x for link in links if reached & set(link) for x in link}
    assert reached == set(range(13))
