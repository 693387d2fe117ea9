"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, one for each bit position that is set in over half of the hashes of
the document's word shingles. Documents whose fingerprints differ in few bits are linked, and
linked documents form a component.

The search embeds a fingerprint as the numbers of set bits in short segments. Changing one bit
changes one of these counts by one, so the Manhattan distance of two embeddings never exceeds the
number of differing bits. With the segments dealt into ``max_bits + 1`` bands, two fingerprints
within ``max_bits`` agree in all counts of a band at least. Each band is a grid of count vectors;
fingerprints meet in their cells and are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from basketflow.llm.components import connected_components
from basketflow.session import checkpoint_root

BITS = 64
#: Fingerprints compared in one task: a cell with more is dealt into blocks, and each pair of blocks is a task of its own.
BLOCK = 8192


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a text's ``words``-word shingles (XXH64, seed 42); 0 without words.

    ASCII letters are lower-cased, and words end at ASCII white space. Repeated shingles count
    each time. A text with fewer words is one shingle.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words, len(parts))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[width - 1:].tolist())), np.uint64, len(parts) - width + 1)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 100_000):
        votes += np.unpackbits(hashes[at:at + 100_000].astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, words: int = 4) -> Column:
    """SimHash fingerprint of a text column as a long whose 64 bits are the fingerprint; null texts give 0."""

    @F.pandas_udf("long")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = np.array([0 if t is None else fingerprint(t.encode(), words) for t in batch], np.uint64)
            yield pd.Series(found.view(np.int64))

    return convert(text)


def band_cells(mark: Column, bands: int, segment_bits: int) -> list[Column]:
    """For each band, the cell of a fingerprint: the numbers of set bits of its segments, written as one number."""
    cells = []
    for band in range(bands):
        start, end = BITS * band // bands, BITS * (band + 1) // bands
        cell = F.lit(0)
        for at in range(start, end, segment_bits):
            width = min(segment_bits, end - at)
            count = F.bit_count(F.shiftrightunsigned(mark, at).bitwiseAND(F.lit((1 << width) - 1)))
            cell = cell * F.lit(segment_bits + 1) + count
        cells.append(cell)
    return cells


def spanning_links(sides: list[np.ndarray], max_bits: int) -> tuple[list[int], list[int]]:
    """Positions of linked fingerprints, enough of them to keep together what the links connect.

    With one side, all pairs in it count; with two, the pairs across them. Every fingerprint that
    is reached leaves the search, so copies and near copies cost one look, and there are fewer
    links than fingerprints. Positions run through the sides one after the other.
    """
    offset = [0, len(sides[0])]
    rest = [np.arange(len(s)) for s in sides]
    from_, to = [], []
    while len(rest[0]):
        frontier = [(0, int(rest[0][0]))]
        rest[0] = rest[0][1:]
        while frontier:
            side, x = frontier.pop()
            other = side if len(sides) == 1 else 1 - side
            near = np.bitwise_count(sides[other][rest[other]] ^ sides[side][x]) <= max_bits
            if near.any():
                found = rest[other][near].tolist()
                rest[other] = rest[other][~near]
                from_ += [offset[side] + x] * len(found)
                to += [offset[other] + y for y in found]
                frontier += [(other, y) for y in found]
    return from_, to


def near_links(marks: DataFrame, max_bits: int, segment_bits: int = 2, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` between the ids of ``marks (id, mark)`` that connect all marks within ``max_bits``.

    The number of cells depends on the segments alone (some thousands), so their sizes fit into a
    broadcast table whatever the input.
    """
    cells = marks.select("id", "mark", F.posexplode(F.array(*band_cells(F.col("mark"), max_bits + 1, segment_bits))).alias("band", "cell"))
    sizes = cells.groupBy("band", "cell").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    dealt = cells.join(F.broadcast(sizes), ["band", "cell"]).withColumn("block", F.pmod(F.xxhash64("mark"), F.col("blocks")).cast("int"))
    # Block i meets every block j: the task (smaller, larger) gets both.
    tasks = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "mark", "band", "cell", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, marks_, first = group["id"].to_numpy(), group["mark"].to_numpy().view(np.uint64), (group["block"] == group["i"]).to_numpy()
        if group["i"].iloc[0] == group["j"].iloc[0]:
            sides = [marks_]
        else:
            ids, sides = np.concatenate([ids[first], ids[~first]]), [marks_[first], marks_[~first]]
        a, b = spanning_links(sides, max_bits)
        return pd.DataFrame({"a": ids[a], "b": ids[b]}) if a else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return tasks.groupBy("band", "cell", "i", "j").applyInPandas(compare, "a long, b long").distinct()


def simhash_components(docs: DataFrame, words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, mark, component)`` for every row of ``docs``; the component is the smallest linked id.

    Equal fingerprints count once in the search. Empty and null texts have fingerprint 0 and are
    linked like any other. Rows that share an id may have different components
    when their texts do. Rows without an id take part only through others with the same fingerprint. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select(F.col(id_col).cast("long").alias("id"), simhash(F.col(text_col), words).alias("mark")).checkpoint()
    marks = marked.groupBy("mark").agg(F.min("id").alias("id")).checkpoint()
    groups = connected_components(near_links(marks.where("id IS NOT NULL"), max_bits))
    component = marks.join(groups.withColumnRenamed("node", "id"), "id", "left").select("mark", F.coalesce("component", "id").alias("component"))
    return marked.join(component, "mark").select(F.col("id").alias(id_col), "mark", "component")
