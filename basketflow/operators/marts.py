"""Daily sales: exact per day, and approximate counts that merge across days."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# lg2 of the HLL register count; 2^14 registers give ~0.8 % standard error,
# well inside a 5 % bound on every day and on merged months.
HLL_LG_K = 14


def daily_sales(warehouse: DataFrame) -> DataFrame:
    """Orders (distinct invoices), units and revenue per calendar day with lines."""
    return (
        warehouse.select(
            F.to_date("invoicedate").alias("order_date"), "invoiceno", "quantity", "revenue"
        )
        .groupBy("order_date")
        .agg(
            F.count_distinct("invoiceno").cast("bigint").alias("total_orders"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"),
        )
    )


def daily_order_sketches(warehouse: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per day: an HLL sketch of invoice numbers (mergeable) and exact units."""
    return (
        warehouse.groupBy(F.to_date("invoicedate").alias("order_date"))
        .agg(
            F.hll_sketch_agg("invoiceno", lg_k).alias("orders_sketch"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
        )
    )


def approx_daily_orders(warehouse: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct invoices per day, exact units."""
    return daily_order_sketches(warehouse, lg_k).select(
        "order_date",
        F.hll_sketch_estimate("orders_sketch").cast("bigint").alias("approx_orders"),
        "total_quantity",
    )


def merge_sketches_by_month(sketches: DataFrame) -> DataFrame:
    """Monthly approximate orders from daily sketches, without rereading lines."""
    return (
        sketches.groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.hll_union_agg("orders_sketch").alias("orders_sketch"))
        .select("month", F.hll_sketch_estimate("orders_sketch").cast("bigint").alias("approx_orders"))
    )
