"""Order level: roll lines up to invoices and measure gaps between a customer's orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from basketflow.functions.timecalc import whole_days
from basketflow.operators.sequence import previous_time


def order_rollup(warehouse: DataFrame) -> DataFrame:
    """One row per (customer, invoice): lines, value, earliest line time and its date."""
    return (
        warehouse.groupBy("customerid", "invoiceno")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("revenue").cast("decimal(18,2)").alias("order_value"),
            F.min("invoicedate").alias("order_time"),
        )
        .withColumn("order_date", F.to_date("order_time"))
    )


def inter_order_gaps(warehouse: DataFrame) -> DataFrame:
    """Per order: the customer's previous order time and the gap in whole days."""
    orders = order_rollup(warehouse).select("customerid", "order_time")
    with_prev = previous_time(orders, ["customerid"], "order_time")
    return with_prev.select(
        "customerid", "order_time", "prev_order_time",
        whole_days(F.col("prev_order_time"), F.col("order_time")).cast("bigint").alias("gap_days"),
    )


def cohort_retention(warehouse: DataFrame) -> DataFrame:
    """Customers by the month of their first line: how many buy again, and for how much, in each later month.

    Every month from the cohort's own to the last of the history has a row, also without a buyer.
    """
    monthly = warehouse.groupBy("customerid", F.trunc("invoicedate", "month").alias("month")).agg(F.sum("revenue").alias("revenue"))
    first = monthly.groupBy("customerid").agg(F.min("month").alias("cohort_month"))
    bought = monthly.join(first, "customerid").groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
    last = monthly.agg(F.max("month").alias("last_month"))  # one row
    calendar = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size")).crossJoin(F.broadcast(last)).select(
        "cohort_month", "cohort_size", F.explode(F.sequence("cohort_month", "last_month", F.expr("interval 1 month"))).alias("month"))
    active = F.coalesce("active_customers", F.lit(0))
    return calendar.join(bought, ["cohort_month", "month"], "left").select(
        "cohort_month",
        (12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")).alias("month_number"),
        "cohort_size", active.alias("active_customers"), (active / F.col("cohort_size")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )


def net_sales(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Per customer: revenue of the sales, value of the cancelled goods, and what is left of it.

    Cancelled lines aren't matched to single sales, so a customer may end below zero.
    """
    amounts = sales.select("customerid", F.col("revenue").alias("sold"), F.lit(0).cast("decimal(14,2)").alias("cancelled")).unionByName(
        cancellations.select("customerid", F.lit(0).cast("decimal(14,2)").alias("sold"), (-F.col("revenue")).cast("decimal(14,2)").alias("cancelled"))
    )
    totals = amounts.groupBy("customerid").agg(F.sum("sold").alias("sold"), F.sum("cancelled").alias("cancelled"))
    return totals.select(
        "customerid",
        F.col("sold").cast("decimal(18,2)").alias("gross_revenue"),
        F.col("cancelled").cast("decimal(18,2)").alias("cancelled_revenue"),
        (F.col("sold") - F.col("cancelled")).cast("decimal(18,2)").alias("net_revenue"),
        F.try_divide(F.col("cancelled").cast("double"), F.col("sold").cast("double")).alias("cancelled_share"),
    )
