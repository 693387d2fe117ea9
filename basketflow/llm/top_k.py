"""Exact top-k search by inner product on a pivot-distance index.

One more coordinate gives all vectors the same length, which turns the largest inner product into
the smallest distance. The index keys a vector by its nearest pivot and the distance to it, in
sorted order. Vectors whose distances to the pivot are alike form a ring, and a query looks at
the rings nearest to its own distance first. By the triangle inequality no vector of a ring can be
closer than the difference of the two distances, so a search ends as soon as that bound can't
beat the k best found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from basketflow.session import new_work_dir

#: Pivots, chosen from so many vectors; they only steer the order of the search.
PIVOTS = 32
PIVOT_SAMPLE = 2_000
#: Queries that one pass over the index answers.
QUERIES = 4_096
#: Rounding of a bound, in squares of the longest vector: distances near zero lose half their digits.
ROUNDING = 1e-6
#: Vectors looked at in one step outwards.
RING = 1_024


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors far apart from each other: each next one is the farthest from those before."""
    chosen = [0]
    distance = ((sample - sample[0]) ** 2).sum(1)
    while len(chosen) < min(count, len(sample)) and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with a coordinate more that gives all of them the length ``longest``."""
    return np.hstack([vectors, np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(1)))[:, None]])


def search_rings(ids: np.ndarray, vectors: np.ndarray, pivot: np.ndarray, distance: np.ndarray, pivots: np.ndarray, longest: float, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The ``k`` best (id, score) among vectors sorted by pivot and distance, ties to smaller ids, without the query itself."""
    length = float(query @ query)
    to_pivot = np.sqrt(np.maximum(0, length + longest**2 - 2 * pivots[:, :-1] @ query))
    borders = np.flatnonzero(np.diff(pivot, prepend=-1))
    rings = []
    for start, stop in zip(borders, [*borders[1:], len(pivot)]):
        for a in range(start, stop, RING):
            b, d = min(a + RING, stop), to_pivot[pivot[start]]
            gap = max(0.0, distance[a] - d, d - distance[b - 1])
            rings.append(((length + longest**2 - gap**2) / 2, a, b))  # no score of the ring is above this
    best_ids, best = np.zeros(0, np.int64), np.zeros(0)
    for bound, a, b in sorted(rings, reverse=True):
        if len(best) == k and bound < best[-1] - 0.5 - ROUNDING * longest**2:
            break
        own = ids[a:b] != query_id
        best_ids, best = np.r_[best_ids, ids[a:b][own]], np.r_[best, (vectors[a:b] @ query)[own]]
        order = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[order], best[order]
    return [*zip(best_ids.tolist(), best.astype(np.int64).tolist())]


def finite(vector: Column | str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def top_k_inner_product(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors (id, vector)`` with the largest inner product for each row of ``queries``.

    Returns ``(query_id, rank, id, score)``; ties go to the smaller id, and a row is never its own
    result. Vectors hold whole numbers as doubles; scores are exact up to 2^53. Rows whose id or
    vector is null, or whose vector holds nulls or non-finite numbers or has another length than
    most, take no part. Repeated rows count each time.

    The index is dealt out by ranges of pivot and distance, so vectors that are all alike spread
    over many tasks. Queries go through it in blocks of bounded size.
    """
    spark = vectors.sparkSession
    schema = "query_id long, id long, score long"
    usable = F.col("id").isNotNull() & finite("vector")
    vectors, queries = (t.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector")).where(usable) for t in (vectors, queries))
    sizes = vectors.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if sizes is None or not sizes["size"]:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    vectors, queries = (t.where(F.size("vector") == sizes["size"]) for t in (vectors, queries))
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    longest = float(vectors.agg(F.max(squares)).first()[0]) ** 0.5
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).collect()
    pivots = choose_pivots(lifted(np.array([r["vector"] for r in sample]), longest))

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                # All lifted vectors have the same length, so the product gives the distance.
                squared = 2 * longest**2 - 2 * lifted(np.stack(batch["vector"]), longest) @ pivots.T
                yield batch.assign(pivot=squared.argmin(1), distance=np.sqrt(np.maximum(0, squared.min(1))))

    path = new_work_dir(spark, "pivot-index")
    index = vectors.mapInPandas(nearest, "id long, vector array<double>, pivot int, distance double")
    index.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id").write.parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")

    queries = queries.distinct()
    blocks = max(1, -(-queries.count() // QUERIES))
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast([(r["id"], np.array(r["vector"])) for r in asked])

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    part = batch.sort_values(["pivot", "distance", "id"])  # files may have been cut and put together anew
                    held = part["id"].to_numpy(), np.stack(part["vector"]), part["pivot"].to_numpy(), part["distance"].to_numpy()
                    yield pd.DataFrame([(q, *hit) for q, x in sent.value for hit in search_rings(*held, pivots, longest, q, x, k)], columns=["query_id", "id", "score"])

        index.mapInPandas(search, schema).write.mode("append").parquet(f"{path}/found")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = spark.read.schema(schema).parquet(f"{path}/found").withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
