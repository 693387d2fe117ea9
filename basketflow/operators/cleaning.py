"""Business filter, text cleaning, line fingerprints and deduplication of invoice lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from basketflow.functions.fingerprints import line_hash
from basketflow.functions.text import clean_text
from basketflow.functions.timecalc import time_text, ts_literal
from basketflow.schemas import SOURCE_COLUMNS, TEXT_COLUMNS, WAREHOUSE_COLUMNS

# Raw lines that one task merges: its hash tables stay at some 200 MB, however many lines there are.
LINES_PER_TASK = 250_000


def raw_revenue() -> Column:
    """Exact line value ``quantity * unitprice`` as decimal(29,6); NULL if either is NULL."""
    return F.col("quantity") * F.col("unitprice")


def business_filter() -> Column:
    """Filter predicate of the lines the load keeps, judged on raw values before any cleaning.

    Cancellations are recognised by an upper-case ``C`` only, so ``c1`` and
    `` C1`` are kept.  NULL invoice, quantity, price or customer make the
    predicate NULL, which drops the line.  Kept as a plain conjunction so the
    NULL tests, the prefix test and the range test push down into the scan.
    """
    inv = F.col("invoiceno")
    return (
        inv.isNotNull()
        & ~inv.startswith("C")
        & (F.col("quantity") > 0)
        & F.col("customerid").isNotNull()
        & (raw_revenue() > 0)
    )


def business_rule() -> Column:
    """The business filter as a non-NULL flag (false where the filter is NULL)."""
    return F.coalesce(business_filter(), F.lit(False))


def rejection_reason() -> Column:
    """First business rule a raw line breaks, NULL for kept lines."""
    inv, qty = F.col("invoiceno"), F.col("quantity")
    return (
        F.when(inv.isNull(), F.lit("missing_invoice"))
        .when(inv.startswith("C"), F.lit("cancelled"))
        .when(qty.isNull() | (qty <= 0), F.lit("bad_quantity"))
        .when(F.col("customerid").isNull(), F.lit("missing_customer"))
        .when(F.col("unitprice").isNull() | (raw_revenue() <= 0), F.lit("bad_revenue"))
    )


def cleaned_columns(separator: str = "|") -> list[Column]:
    """Cleaned texts, typed values, exact revenue and ``row_hash`` of a raw line."""
    cleaned = {c: clean_text(c) for c in TEXT_COLUMNS}
    hash_cols = {
        "invoiceno": cleaned["invoiceno"],
        "stockcode": cleaned["stockcode"],
        "description": cleaned["description"],
        "quantity": F.col("quantity"),
        "invoicedate": F.col("invoicedate"),
        "unitprice": F.col("unitprice"),
        "customerid": F.col("customerid"),
        "country": cleaned["country"],
    }
    return [
        cleaned["invoiceno"].alias("invoiceno"),
        cleaned["stockcode"].alias("stockcode"),
        cleaned["description"].alias("description"),
        F.col("quantity"),
        F.col("invoicedate"),
        F.col("unitprice"),
        F.col("customerid"),
        cleaned["country"].alias("country"),
        raw_revenue().alias("revenue"),
        line_hash(hash_cols, separator).alias("row_hash"),
    ]


def kept_lines(lines: DataFrame, watermark: dt.datetime | str | None = None) -> DataFrame:
    """Raw lines passing the business rule and, if given, at or after ``watermark``."""
    cond = business_filter()
    if watermark is not None:
        cond = cond & (F.col("invoicedate") >= ts_literal(watermark))
    return lines.where(cond)


def clean_kept_lines(
    lines: DataFrame,
    watermark: dt.datetime | str | None = None,
    separator: str = "|",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Kept raw lines, cleaned and fingerprinted, one output row per raw copy."""
    return kept_lines(lines, watermark).select(*cleaned_columns(separator), *carry)


def clean_lines_by_minute(
    lines: DataFrame, watermark: dt.datetime | str | None = None, separator: str = "|", carry: tuple[str, ...] = ()
) -> DataFrame:
    """As :func:`clean_kept_lines`, with the copies of a line in one task, and with their ``_minute``.

    Copies of a line share its minute. The raw lines are therefore dealt by time, before they get longer by their
    fingerprints, and lie in time order. The number of tasks follows from the number of lines.
    """
    kept = kept_lines(lines, watermark).select(*SOURCE_COLUMNS, *carry, F.date_trunc("minute", "invoicedate").alias("_minute"))
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))
    return kept.repartitionByRange(tasks, "_minute").select(*cleaned_columns(separator), *carry, "_minute")


def deduplicate_lines(
    clean: DataFrame, extra_aggs: tuple[Column, ...] = (), hash_only: bool = False, dealt_by: tuple[str, ...] = ()
) -> DataFrame:
    """One row per ``row_hash``; the survivor carries the earliest ``invoicedate``.

    Every other field is part of the fingerprint, so it is a grouping key:
    the aggregate keeps only fixed-width buffers (a hash aggregate with
    map-side combining) and the pick is deterministic, unlike ``dropDuplicates``.
    ``hash_only`` adds a second step for fingerprints that do not determine the
    fields (the separator-free legacy hash), merging lines that share a hash.
    ``dealt_by`` names columns that the fingerprint determines too and by which the copies already lie together; they stay in the result.
    """
    fields = [c for c in SOURCE_COLUMNS if c != "invoicedate"] + ["revenue"]
    lines = clean.groupBy(*dealt_by, "row_hash", *fields).agg(
        F.min("invoicedate").alias("invoicedate"),
        *extra_aggs,
    )
    if hash_only:
        lines = lines.drop(*dealt_by)
        extra = [c for c in lines.columns if c not in fields and c not in ("row_hash", "invoicedate")]
        lines = lines.groupBy("row_hash").agg(
            F.min("invoicedate").alias("invoicedate"),
            *[F.min(c).alias(c) for c in fields + extra],
        )
    return lines


def staging_clean(
    lines: DataFrame, watermark: dt.datetime | str | None = None, separator: str = "|", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Staged lines: filtered, cleaned, fingerprinted and deduplicated, prices unrounded.

    With a watermark only lines at or after it are staged (NULL times drop out);
    without one, a kept line with a NULL time stays, with an empty time field in
    its hash.  The result does not depend on row order or file layout.

    Each task merges the copies of a span of time, and the staged lines lie in time order.
    ``keep=("_minute",)`` adds the minute to the result.
    """
    deduped = deduplicate_lines(clean_lines_by_minute(lines, watermark, separator), hash_only=separator == "", dealt_by=("_minute",))
    return deduped.select(
        "invoiceno", "stockcode", "description", "quantity", "invoicedate",
        "unitprice", "customerid", "country", "revenue", "row_hash", *keep,
    )


def round_to_warehouse(staged: DataFrame, fail_on_null_time: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Warehouse form of staged lines: price to 4 places, revenue to 2 (half away from zero).

    A NULL line time fails the job while it runs (``raise_error``), without a
    separate pass over the data.  ``keep`` names further columns of the result.
    """
    ts = F.col("invoicedate")
    if fail_on_null_time:
        ts = F.when(ts.isNull(), F.raise_error(F.lit("quality gate: kept line with NULL invoicedate"))).otherwise(ts)
    return staged.select(
        "row_hash", "invoiceno", "stockcode", "description", "quantity",
        ts.alias("invoicedate"),
        F.col("unitprice").cast("decimal(12,4)").alias("unitprice"),
        "customerid", "country",
        F.col("revenue").cast("decimal(14,2)").alias("revenue"),
        *keep,
    )


def warehouse_lines(lines: DataFrame) -> DataFrame:
    """Warehouse lines of a full load of ``lines`` (all deliveries at once)."""
    return round_to_warehouse(staging_clean(lines)).select(*WAREHOUSE_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Raw lines the business rule drops, unchanged, with the first rule each breaks."""
    return lines.where(~business_rule()).withColumn("reason", rejection_reason())


def cancelled_lines(lines: DataFrame) -> DataFrame:
    """Cancelled goods of known customers, cleaned and with repeated copies merged as the load does with sales.

    Judged on the cleaned invoice number, so a lower-case or indented ``C`` counts too.
    """
    returned = lines.where(F.col("customerid").isNotNull() & (F.col("quantity") < 0) & (F.col("unitprice") > 0))
    return deduplicate_lines(returned.select(*cleaned_columns()).where(F.col("invoiceno").startswith("C")))


def duplicate_line_groups(lines: DataFrame) -> DataFrame:
    """Clean lines delivered as two or more raw copies, with the deliveries that carried them."""
    clean = clean_kept_lines(lines, carry=("extract_id",))
    return (
        clean.groupBy("row_hash")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("extract_id").alias("extracts"),
            F.min("extract_id").alias("first_extract"),
            F.max("extract_id").alias("last_extract"),
        )
        .where(F.col("copies") >= 2)
    )


def edited_line_versions(lines: DataFrame) -> DataFrame:
    """Natural line keys delivered with more than one (quantity, unitprice) pair."""
    kept = kept_lines(lines).select(
        clean_text("invoiceno").alias("invoiceno"),
        clean_text("stockcode").alias("stockcode"),
        "customerid",
        F.concat(time_text(F.col("invoicedate"), 16), F.lit(":00")).cast("timestamp_ntz").alias("line_minute"),
        "quantity", "unitprice", "extract_id",
    )
    return (
        kept.groupBy("invoiceno", "stockcode", "customerid", "line_minute")
        .agg(
            F.count_distinct("quantity", "unitprice").alias("versions"),
            F.min("extract_id").alias("first_extract"),
            F.max("extract_id").alias("last_extract"),
        )
        .where(F.col("versions") > 1)
    )


def hash_collision_audit(lines: DataFrame) -> DataFrame:
    """Separator-free line texts shared by two or more distinct staged lines.

    Each such text is a sale the legacy fingerprint would silently merge.
    """
    staged = staging_clean(lines)
    legacy = line_hash(
        {c: F.col(c) for c in SOURCE_COLUMNS}, separator=""
    )
    return (
        staged.select(legacy.alias("joined_md5"))
        .groupBy("joined_md5")
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") >= 2)
    )
