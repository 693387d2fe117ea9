"""Near duplicates, benchmark passages and nearest vectors, against brute force."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from basketflow.llm.components import connected_components
from basketflow.llm.decontaminate import WORDS, benchmark_passages, build_index, search
from basketflow.llm.reports import nearest_vectors
from basketflow.llm.simhash import fingerprint, near_links, simhash_components
from basketflow.llm.top_k import top_k_inner_product
from corpus_pipeline import one_of_each_group


def brute_components(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chain_star_and_pair(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(201, 200), (200, 201), (5, 5), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(31)}, **{100 + i: 100 for i in range(20)}, 200: 200, 201: 200}


def test_links_keep_every_group_together_across_blocks(spark):
    rng = random.Random(3)
    marks = []
    for _ in range(12):
        mark = rng.getrandbits(64)
        for _ in range(5):
            marks.append(mark)
            for bit in rng.sample(range(64), rng.choice((2, 4, 5))):
                mark ^= 1 << bit
    signed = [(i, int(np.uint64(m).view(np.int64))) for i, m in enumerate(marks)]
    links = near_links(spark.createDataFrame(signed, "id long, mark long"), max_bits=4, block=2)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    want = brute_components(range(len(marks)), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 4)
    assert {i: got.get(i, i) for i in want} == want


def test_near_duplicates_of_odd_documents(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(1, None), (2, ""), (3, text), (4, text.upper()), (5, text + " more"), (6, "something else entirely here"), (7, " \t\n")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    got = {r["doc_id"]: (r["mark"], r["component"]) for r in simhash_components(docs).collect()}
    marks = {i: fingerprint((t or "").encode(), 4) for i, t in rows}
    want = brute_components([*marks], lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 4)
    assert {i: c for i, (_, c) in got.items()} == want and want[2] == want[7] == 1 and want[4] == 3
    assert simhash_components(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d, e = (" ".join(f"{x}{i}" for i in range(200)) for x in "abcde")
    # Repeated rows, an id shared by two texts, copies without an id, and a copy with and one without.
    rows = [(1, a), (1, a), (2, b), (3, b), (3, c), (None, d), (None, d), (None, e), (4, e), (5, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in one_of_each_group(spark, docs, "").collect()]
    assert sorted(got, key=lambda r: r[1]) == [(1, a), (2, b), (3, c), (None, d), (4, e)]


def test_edited_benchmark_passages_are_found_and_other_texts_are_not(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(words, k=40))) for i in range(20)] + [(90, None), (91, ""), (92, "tiny item")]
    docs = []
    for i, text in items[:20]:
        edited = text.upper().split()
        edited[7], edited[20:21] = "CHANGED", ["two", "new"]
        docs += [(i, " ".join([*rng.choices(words, k=60), *edited, *rng.choices(words, k=60)])), (100 + i, " ".join(rng.choices(words, k=200)))]
    docs += [(200, None), (201, ""), (202, "a Tiny, item!")]
    found = benchmark_passages(F.col("text"), spark.createDataFrame(items, "item_id long, text string"))
    got = spark.createDataFrame(docs, "doc_id long, text string").select("doc_id", F.explode(found).alias("p")).select("doc_id", "p.*").collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {*((i, i) for i in range(20)), (202, 92)}
    assert all(abs(r["first_word"] - 60) <= 2 and r["edits"] <= 3 for r in got if r["doc_id"] < 20)


def test_short_items_are_found_wherever_their_edits_are():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(5_000)]
    for size in (1, 2, 4, 5, 6, 8, 9, 10, 12, 15, 16, 18, 20, 40):
        items = [rng.choices(words, k=size) for _ in range(300)]
        index = build_index([(i, " ".join(item)) for i, item in enumerate(items)])
        edits = size // 5
        spread = [(k + 1) * (size + 1) // (edits + 1) - 1 for k in range(edits)]
        for places in (range(edits), spread):
            for new in ([], ["changed"]):
                texts = []
                for item in items:
                    edited = [x for k, word in enumerate(item) for x in (new if k in places else [word])]
                    texts.append(WORDS.hashes(" ".join([*rng.choices(words, k=20), *edited, *rng.choices(words, k=20)])))
                found = sum(i in {p[0] for p in passages} for i, passages in enumerate(search(texts, index)))
                assert found >= (0.98 if edits else 1) * len(items), (size, places, new)  # 0.99 are promised; 300 trials vary


def test_every_copy_of_an_item_is_found():
    rng = random.Random(9)
    words = [f"w{i}" for i in range(5_000)]
    item, filler = rng.choices(words, k=30), rng.choices(words, k=50)
    edited = [*item[:10], "changed", *item[11:]]
    text = WORDS.hashes(" ".join([*filler, *item, *edited, *filler, *item]))
    assert search([text, text[:60]], build_index([(7, " ".join(item))])) == [[(7, 50, 80, 0), (7, 80, 110, 1), (7, 160, 190, 0)], []]


def test_nearest_vectors_with_ties_and_faulty_rows(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.integers(-9, 9, 6)]) for i in range(300)] + [(i, [1.0] * 6) for i in range(300, 400)]
    faulty = [(500, None), (501, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (502, [float("nan")] * 6), (503, [float("inf")] * 6), (504, [9.0])]
    table = spark.createDataFrame(vectors + faulty, "id long, vector array<double>")
    got = top_k_inner_product(table, table.where("id % 50 = 0"), 5).collect()
    want = set()
    for q, x in vectors:
        if q % 50 == 0:
            scores = sorted((-int(np.dot(x, y)), i) for i, y in vectors if i != q)[:5]
            want |= {(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in got} == want
    assert top_k_inner_product(table.limit(0), table, 5).count() == 0


def test_vectors_with_non_finite_components_are_no_neighbours(spark, tmp_path):
    rng = np.random.default_rng(6)
    whole = [(i, [float(x) / 256 for x in rng.integers(-300, 300, 6)]) for i in range(200)]
    # Made-up faulty vectors, among them one that would be a query.
    faulty = [(250, [float("inf")] + [0.5] * 5), (251, [float("-inf")] + [0.5] * 5), (252, [float("nan")] + [9.0] * 5), (253, [None] + [9.0] * 5), (254, None)]
    found = []
    for name, rows in (("whole", whole), ("faulty", whole + faulty)):
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        found.append({tuple(r) for r in nearest_vectors(spark, f"{tmp_path}/{name}").collect()})
    assert found[0] == found[1] and len(found[0]) == 20


def test_a_very_large_component_changes_no_other_neighbours(spark):
    rng = np.random.default_rng(8)
    vectors = rng.integers(-256, 256, (3000, 16)).astype(float)
    vectors[17, 3] = 256e9
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    got = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in top_k_inner_product(table, table.where("id % 50 = 0"), 5).collect()}
    for q in range(0, 3000, 50):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:5]
        assert [got[q, r + 1] for r in range(5)] == [(i, int(scores[i])) for i in order]
