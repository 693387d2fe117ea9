"""Data-quality checks: NULLs, duplicate fingerprints and value ranges, fused into one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from basketflow.functions.fingerprints import line_hash
from basketflow.functions.text import trim_spaces

NULL_CHECKED = [
    "invoiceno", "stockcode", "quantity", "invoicedate", "unitprice",
    "customerid", "country", "revenue", "row_hash",
]
CHECK_NAMES = (
    [f"null_{c}" for c in NULL_CHECKED]
    + ["duplicate_row_hash", "quantity_nonpositive", "revenue_nonpositive", "unitprice_negative"]
)


class QualityGateError(ValueError):
    """Raised when a quality check fails; the load must not write."""


def _row_checks() -> list[Column]:
    checks = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in NULL_CHECKED]
    checks += [
        F.count_if(F.col("quantity") <= 0).alias("quantity_nonpositive"),
        F.count_if(F.col("revenue") <= 0).alias("revenue_nonpositive"),
        F.count_if(F.col("unitprice") < 0).alias("unitprice_negative"),
    ]
    return checks


def _as_check_rows(wide: DataFrame, keys: list[str]) -> DataFrame:
    stacked = wide.unpivot(keys, CHECK_NAMES, "check", "violations")
    return stacked.select(
        *keys, "check", F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def quality_checks(staged: DataFrame, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """The thirteen checks over staged lines: ``check, violations, passed``.

    Lines are counted per fingerprint first, which tells duplicates, so one pass over ``staged`` serves all checks.
    ``dealt_by`` names columns that the fingerprint determines and by which the lines already lie together: no line moves then.
    """
    per_hash = staged.groupBy(*dealt_by, "row_hash").agg(F.count(F.lit(1)).alias("copies"), *_row_checks())
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in CHECK_NAMES if c != "duplicate_row_hash"]
    wide = per_hash.agg(*totals, F.count_if(F.col("copies") > 1).alias("duplicate_row_hash"))
    return _as_check_rows(wide.withColumn("_one", F.lit(1)), ["_one"]).drop("_one")


def failed_checks(checks: DataFrame) -> list[tuple[str, int]]:
    """Collect the (at most thirteen) failed checks to the driver."""
    return [(r["check"], r["violations"]) for r in checks.where(~F.col("passed")).collect()]


def enforce_gate(checks: DataFrame) -> None:
    """Raise :class:`QualityGateError` listing every failed check."""
    failed = failed_checks(checks)
    if failed:
        detail = ", ".join(f"{name}={count}" for name, count in failed)
        raise QualityGateError(f"quality gate failed: {detail}")


def raw_quality_report(lines: DataFrame) -> DataFrame:
    """The thirteen checks per delivery on raw rows, before any cleaning or filtering."""
    def up(c: str) -> Column:
        return F.upper(trim_spaces(c))

    raw = lines.select(
        "extract_id", "invoiceno", "stockcode", "quantity", "invoicedate", "unitprice",
        "customerid", "country",
        (F.col("quantity") * F.col("unitprice")).alias("revenue"),
        line_hash({
            "invoiceno": up("invoiceno"), "stockcode": up("stockcode"),
            "description": up("description"), "quantity": F.col("quantity"),
            "invoicedate": F.col("invoicedate"), "unitprice": F.col("unitprice"),
            "customerid": F.col("customerid"), "country": up("country"),
        }).alias("row_hash"),
    )
    row_level = raw.groupBy("extract_id").agg(*_row_checks())
    dup = (
        raw.groupBy("extract_id", "row_hash").count().where(F.col("count") > 1)
        .groupBy("extract_id").agg(F.count(F.lit(1)).alias("duplicate_row_hash"))
    )
    wide = row_level.join(dup, "extract_id", "left").fillna(0, ["duplicate_row_hash"])
    return _as_check_rows(wide, ["extract_id"])
