"""Small-row builders for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from basketflow.schemas import RETAIL_LINES_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def raw_lines(spark: SparkSession, rows: list[tuple], extract_id: int = 1) -> DataFrame:
    """Raw line rows (the eight source columns) as one delivery."""
    full = []
    for r in rows:
        inv, stock, desc, qty, when, price, cust, country = r
        full.append((
            inv, stock, desc, qty, ts(when) if isinstance(when, str) else when,
            None if price is None else Decimal(str(price)), cust, country,
            extract_id, ts("2011-12-31 00:00:00"),
        ))
    return spark.createDataFrame(full, RETAIL_LINES_SCHEMA)
