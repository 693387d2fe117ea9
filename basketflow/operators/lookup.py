"""Size-checked broadcast of small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Per-delivery, per-day and per-model lookups stay far below this; anything
# larger is joined with a shuffle instead of being broadcast.
MAX_BROADCAST_ROWS = 200_000


def small_lookup(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise ``df`` and broadcast it if it has at most ``max_rows`` rows.

    The rows are brought back as a local relation only after the bound is
    proven; beyond it the original (shuffle-joined) plan is returned unchanged.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    local = df.sparkSession.createDataFrame(rows, schema=df.schema)
    return F.broadcast(local)
