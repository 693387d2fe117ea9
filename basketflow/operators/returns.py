"""Returned goods, taken off the sales that they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def match_returns(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Warehouse lines with the units that later cancellations took back, and the revenue that is left.

    A cancellation takes units of the same customer and product from the latest earlier sale that has
    some left, then from the one before. Among sales of the same time the smallest ``row_hash`` comes
    first. Units without a sale cancel nothing, nor do cancellations without a time.

    A customer's units of a product are a pile: sales put units on top, cancellations take them from
    there. A sale keeps what lies above its bottom when the pile is at its lowest from then on. Heights
    and lowest points are running sums and minima over the moves of one customer and product, which lie
    in one task, so every line is moved once.
    """
    columns = ("customerid", "stockcode", "invoicedate", "row_hash")
    moves = sales.select(*columns, F.col("quantity").cast("bigint").alias("units"), "quantity", "revenue").unionByName(
        cancellations.where("invoicedate IS NOT NULL").select(*columns, F.col("quantity").cast("bigint").alias("units")), allowMissingColumns=True
    )
    # At equal times cancellations come first: they reach only earlier sales.
    pile = Window.partitionBy("customerid", "stockcode")
    by_time = pile.orderBy("invoicedate", F.col("units") > 0, F.desc("row_hash")).rowsBetween(Window.unboundedPreceding, 0)
    backwards = pile.orderBy(F.desc("invoicedate"), F.col("units") <= 0, "row_hash").rowsBetween(Window.unboundedPreceding, 0)

    # The balance counts units without a sale too; how far it has been below zero is what they make up.
    piles = moves.withColumn("balance", F.sum("units").over(by_time))
    piles = piles.withColumn("height", F.col("balance") - F.least(F.lit(0), F.min("balance").over(by_time)))
    piles = piles.withColumn("low", F.min("height").over(backwards))
    kept = F.greatest(F.lit(0), F.col("low") - (F.col("height") - F.col("units")))
    sold = piles.where("units > 0").withColumn("kept", kept)
    # Whole cents, so that halves are rounded once and exactly.
    cents = F.expr("(2 * cast(revenue * 100 AS decimal(16,0)) * cast(kept AS decimal(10,0)) + quantity) div (2 * cast(quantity AS decimal(10,0)))")
    return sold.select(
        "row_hash", "customerid", "stockcode", "quantity", (F.col("quantity") - F.col("kept")).cast("int").alias("cancelled_quantity"),
        (cents.cast("decimal(14,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(14,2)").alias("net_revenue"),
    )
