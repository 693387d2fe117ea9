"""Ranked lexical search: the best documents for each of many items, by blocked matrix products.

A term's score in a document is its weight (rarer terms weigh more) times its impact, which grows
with the term's occurrences and falls with the document's length. The items' own terms form a
compact vocabulary. Documents become dense tiles of impacts over it, and a tile times the items'
weights gives all scores of its documents at once. Weights and impacts are whole numbers, and
vocabulary tiles are cut so that no sum in a product reaches 2^53: the products are exact, equal
scores are really equal, and ties go to the smaller document id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

#: Items and item terms (repeats included) that one pass over the documents serves.
ITEMS, ITEM_TERMS = 500, 20_000
#: Cells of a document tile, and terms of a vocabulary tile.
CELLS, TILE_TERMS = 1_500_000, 1_024
#: Largest impact that a term can have.
MAX_IMPACT = 1_000_000
EXACT = 2**53
#: ASCII letters (as lower case), digits and all bytes of other characters make up terms; the rest parts them.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

REFERENCE_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                         '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS total FROM lengths),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words WHERE term IN (SELECT term FROM asked) GROUP BY doc_id, term),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
  FROM counts, corpus GROUP BY term),
impacts AS (
  SELECT doc_id, term, (1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // total)) AS impact
  FROM counts JOIN lengths USING (doc_id), corpus),
scores AS (
  SELECT item_id, doc_id, sum(w * impact)::BIGINT AS score
  FROM asked JOIN weights USING (term) JOIN impacts USING (term) GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return text.encode().translate(TERM_BYTES).split() if text else []


def term_statistics(documents: DataFrame, vocabulary: dict[bytes, int], text_col: str) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all of them, and for each term of the vocabulary the documents that hold it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, texts, total = np.zeros(len(vocabulary) + 1, np.int64), 0, 0
        for batch in batches:
            for text in batch[text_col]:
                found = terms(text)
                texts += bool(found)
                total += len(found)
                # Terms outside the vocabulary all fall into the last place, which isn't read.
                holding[np.fromiter({*map(vocabulary.get, found, repeat(len(vocabulary)))}, np.int64)] += 1
        seen = np.flatnonzero(holding[:-1])
        yield pd.DataFrame({"term": [-1, -2, *seen], "n": [texts, total, *holding[seen]]})

    found = {r["term"]: r["n"] for r in documents.select(text_col).mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return found.get(-1, 0), found.get(-2, 0), np.array([found.get(t, 0) for t in range(len(vocabulary))], np.int64)


def weight_tiles(items: list[list[bytes]], vocabulary: dict[bytes, int], holding: np.ndarray, texts: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Tiles of (terms, weights of these terms in each item) whose products with impacts stay below 2^53.

    A term that an item repeats so often that its weight alone would pass the bound takes several columns.
    """
    weight = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    table = np.zeros((len(vocabulary), len(items)), np.int64)
    for i, item in enumerate(items):
        np.add.at(table[:, i], [vocabulary[t] for t in item], 1)
    table *= weight[:, None]
    most = (EXACT - 1) // MAX_IMPACT
    tiles, chosen, rows, room = [], [], [], most
    for term in np.flatnonzero(table.any(1)).tolist():
        left = table[term]
        while left.any():
            part = np.minimum(left, most)
            left = left - part
            if chosen and (part.max() > room or len(chosen) == TILE_TERMS):
                tiles.append((np.array(chosen), np.array(rows, np.float64)))
                chosen, rows, room = [], [], most
            chosen.append(term)
            rows.append(part)
            room -= int(part.max())
    if chosen:
        tiles.append((np.array(chosen), np.array(rows, np.float64)))
    return tiles


def impact_tile(texts: list[list[bytes]], vocabulary: dict[bytes, int], documents: int, total: int) -> np.ndarray:
    """Impact of each vocabulary term (columns) in each text (rows), as whole numbers in float64."""
    width = len(vocabulary) + 1
    n = np.array([*map(len, texts)], np.int64)
    place = np.concatenate([np.fromiter(map(vocabulary.get, t, repeat(width - 1)), np.int64, len(t)) for t in texts])
    often = np.bincount(place + np.repeat(np.arange(len(texts)) * width, n), minlength=len(texts) * width)
    cells = np.flatnonzero(often)
    tf, length = often[cells], 25 + (75 * n * documents) // max(1, total)
    out = np.zeros(len(texts) * width)
    out[cells] = (1_000_000_000 * tf) // (1000 * tf + 8 * length[cells // width])
    return out.reshape(len(texts), width)


class Best:
    """The k best (score, id) for each item so far, ties to the smaller id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of some documents (rows) for all items (columns); those below 1 don't count."""
        row, item = np.nonzero(scores >= self.least)  # an equal score may still win by its id
        item, score, doc = np.r_[self.item, item], np.r_[self.score, scores[row, item]], np.r_[self.id, ids[row]]
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = rank < self.k
        self.item, self.score, self.id = item[kept], score[kept], doc[kept]
        full = rank == self.k - 1
        self.least[item[full]] = score[full]


def ranked_search(documents: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each row of ``items (item_col, text_col)``.

    Returns ``(<item_col>, rank, <id_col>, score)`` with ranks from 1 and ties by ascending id. Null
    and empty texts have no terms: such items find nothing, such documents are never found.
    Documents without an id count in the statistics but aren't ranked; rows that share an id are
    ranked each on its own, and so is every row of ``items``. Other columns are ignored.

    Items are served in passes of bounded size. A pass reads the documents twice, once for
    statistics and once for scores, and shuffles only the best ``k`` of each partition.
    """
    spark = documents.sparkSession
    parts, ids, held, size = [], [], [], 0
    for row in items.select(F.col(item_col).cast("long"), text_col).toLocalIterator():
        found = terms(row[1])
        if held and (len(held) == ITEMS or size + len(found) > ITEM_TERMS):
            parts.append(_pass(documents, ids, held, k, id_col, text_col, item_col))
            ids, held, size = [], [], 0
        if found:
            ids.append(row[0])
            held.append(found)
            size += len(found)
    if held:
        parts.append(_pass(documents, ids, held, k, id_col, text_col, item_col))
    if not parts:
        return spark.createDataFrame([], f"`{item_col}` long, rank int, `{id_col}` long, score long")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _pass(documents: DataFrame, ids: list[int | None], items: list[list[bytes]], k: int, id_col: str, text_col: str, item_col: str) -> DataFrame:
    spark = documents.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted({t for item in items for t in item}))}
    count, total, holding = term_statistics(documents, vocabulary, text_col)
    tiles = spark.sparkContext.broadcast(weight_tiles(items, vocabulary, holding, count))
    rows = max(1, CELLS // (len(vocabulary) + 1))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(len(items), k)
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at:at + rows]
                impact = impact_tile([terms(t) for t in part["text"]], vocabulary, count, total)
                scores = np.zeros((len(part), len(items)), np.int64)
                for chosen, weights in tiles.value:
                    scores += (impact[:, chosen] @ weights).astype(np.int64)
                best.add(scores, part["id"].to_numpy())
        yield pd.DataFrame({"item": best.item, "id": best.id, "score": best.score})

    texts = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = texts.mapInPandas(score, "item int, id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([*enumerate(ids)], "item int, item_id long")  # no more than ITEMS rows
    return ranked.join(F.broadcast(names), "item").select(F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score")
