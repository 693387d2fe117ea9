"""Ranked lexical search against its reference SQL, with ties, odd rows and several passes."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from basketflow.llm import lexical
from basketflow.llm.reports import documents_for_items
from tests.oracle import assert_matches


def test_search_over_whole_tables_equals_sql(spark, sf_mid):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_mid}/{name}.parquet')")
    assert assert_matches(documents_for_items(spark, sf_mid), con, lexical.REFERENCE_SQL) > 0


@pytest.mark.parametrize("items_per_pass", [2, 500])
def test_odd_rows_and_ties_equal_sql(spark, monkeypatch, items_per_pass):
    monkeypatch.setattr(lexical, "ITEMS", items_per_pass)
    # Made-up texts: repeated ones tie, some have no term, one repeats a term very often.
    texts = ["red fox", "RED fox", "red-fox!", "Ünder übung 42", None, "", " .,;", "fox " * 5000, "blue\tsky\x7fred", "red"] + ["same words here"] * 30
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    items = spark.createDataFrame([(1, "Red fox fox"), (2, None), (3, "..."), (4, "same here"), (5, "übung 42"), (6, "unknown")], "item_id long, text string")
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    con.register("benchmark", items.toPandas())
    got = lexical.ranked_search(docs, items)
    assert assert_matches(got, con, lexical.REFERENCE_SQL) == 6 + 10 + 1  # for items 1, 4 and 5
    tied = [r["doc_id"] for r in sorted(got.where("item_id = 4").collect(), key=lambda r: r["rank"])]
    assert tied == [*range(10, 20)]
    assert lexical.ranked_search(docs, items.limit(0)).count() == lexical.ranked_search(docs.limit(0), items).count() == 0


def test_products_stay_exact_for_terms_repeated_very_often():
    often = lexical.EXACT // lexical.MAX_IMPACT // 5_000
    item = [b"a"] * often + [b"b", b"c"]
    tiles = lexical.weight_tiles([item, [b"b"]], {b"a": 0, b"b": 1, b"c": 2}, np.array([1, 1, 3]), 1_000_000)
    assert len(tiles) > 1
    total = np.zeros((3, 2), np.int64)
    for chosen, weights in tiles:
        assert weights.sum(0).max() * lexical.MAX_IMPACT < lexical.EXACT
        np.add.at(total, chosen, weights.astype(np.int64))
    assert total[0, 0] == often * total[1, 1] and total[1, 0] == total[1, 1] > total[2, 0]
