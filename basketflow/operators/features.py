"""Point-in-time customer features and repeat-purchase labels.

One feature function serves the stored feature table, the training set and
the scoring set; they differ only in the recency anchor and in rounding.
Every feature is a conditional aggregate over one filtered scan of the
warehouse lines (``invoicedate < C``): lines roll up to orders, orders and
lines roll up to customers, and the three per-customer results join on the
customer key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from basketflow.functions.rounding import ratio_half_up
from basketflow.functions.timecalc import ts_literal, whole_days
from basketflow.operators.history import latest_time
from basketflow.operators.sequence import previous_time
from basketflow.params import Windows


@dataclass(frozen=True)
class Anchors:
    """Resolved window edges for one feature computation."""

    max_time: dt.datetime
    cutoff: dt.datetime
    window_start: dt.datetime
    week_start: dt.datetime

    @classmethod
    def resolve(cls, max_time: dt.datetime, windows: Windows) -> "Anchors":
        cutoff = max_time - dt.timedelta(days=windows.f_end)
        return cls(
            max_time=max_time,
            cutoff=cutoff,
            window_start=max_time - dt.timedelta(days=windows.f_start),
            week_start=cutoff - dt.timedelta(days=7),
        )


def require_max_time(warehouse: DataFrame, as_of: dt.datetime | None = None) -> dt.datetime:
    """The anchor ``M``: ``as_of`` if given, else the latest warehouse line time."""
    m = as_of if as_of is not None else latest_time(warehouse)
    if m is None:
        raise ValueError("no warehouse lines: cannot anchor feature windows")
    return m


def _cents(amount: Column) -> Column:
    return (amount * F.lit(100)).cast("decimal(38,0)")


def _money_mean(total: Column, count: Column) -> Column:
    return (ratio_half_up(_cents(total), count, 0) / F.lit(100)).cast("decimal(14,2)")


def customer_features(
    warehouse: DataFrame,
    windows: Windows,
    *,
    recency_to: str = "cutoff",
    stored_types: bool = True,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Fifteen purchase features per customer with a line in the feature window.

    ``recency_to`` is ``"cutoff"`` (C) or ``"max"`` (M) for days_since_last_order.
    ``stored_types`` rounds the averages and the ratio to the feature table's
    decimals (half away from zero); otherwise they stay unrounded doubles.
    """
    a = Anchors.resolve(require_max_time(warehouse, as_of), windows)
    ts = F.col("invoicedate")
    in_w = ts >= ts_literal(a.window_start)
    in_week = ts >= ts_literal(a.week_start)
    lines = warehouse.where(ts < ts_literal(a.cutoff)).select(
        "customerid", "invoiceno", "stockcode", "invoicedate", "revenue",
        in_w.alias("in_w"), in_week.alias("in_week"),
    )
    orders = lines.groupBy("customerid", "invoiceno").agg(
        F.sum("revenue").alias("life_value"),
        F.min("invoicedate").alias("life_first"),
        F.sum(F.when(F.col("in_w"), F.col("revenue"))).alias("w_value"),
        F.min(F.when(F.col("in_w"), ts)).alias("w_time"),
        F.max(F.when(F.col("in_w"), ts)).alias("w_last"),
        F.max("in_week").alias("has_week"),
    )
    per_customer = orders.groupBy("customerid").agg(
        F.count("w_value").alias("f1"),
        F.count_if(F.col("has_week")).alias("f2"),
        F.sum("w_value").alias("f3"),
        F.stddev_samp(F.col("w_value").cast("double")).alias("f9"),
        F.count(F.lit(1)).alias("f12"),
        F.sum("life_value").alias("f13"),
        F.max("w_last").alias("last_w"),
        F.min("life_first").alias("first_life"),
    ).where(F.col("f1") > 0)
    day = F.to_date(ts)
    line_level = lines.where(F.col("in_w") | F.col("in_week")).groupBy("customerid").agg(
        F.count_distinct(F.when(F.col("in_w"), F.col("stockcode"))).alias("f5"),
        F.count_distinct(F.when(F.col("in_w"), day)).alias("f6"),
        F.count_distinct(F.when(F.col("in_week"), day)).alias("f7"),
    )
    w_orders = orders.where(F.col("w_time").isNotNull()).select("customerid", "w_time")
    gaps = (
        previous_time(w_orders, ["customerid"], "w_time")
        .select("customerid", whole_days(F.col("prev_w_time"), F.col("w_time")).alias("gap"))
        .groupBy("customerid")
        .agg(F.sum("gap").alias("gap_sum"), F.count("gap").alias("gap_n"))
    )
    joined = per_customer.join(line_level, "customerid").join(gaps, "customerid", "left")
    anchor = ts_literal(a.cutoff if recency_to == "cutoff" else a.max_time)
    return joined.select("customerid", *feature_columns(ts_literal(a.cutoff), anchor, stored_types))


def feature_columns(cutoff: Column, recency_to: Column, stored_types: bool) -> list[Column]:
    """The fifteen features from a customer's aggregates: sums and counts ``f1`` to ``f13``, gaps, first and last times."""
    f1, f2, f12 = F.col("f1"), F.col("f2"), F.col("f12")
    gap_n = F.coalesce(F.col("gap_n"), F.lit(0))
    gap_sum = F.coalesce(F.col("gap_sum"), F.lit(0))
    if stored_types:
        avg_order_30 = _money_mean(F.col("f3"), f1)
        avg_gap = F.when(gap_n > 0, ratio_half_up(gap_sum, gap_n, 2)).otherwise(F.lit(0)).cast("decimal(10,2)")
        avg_life = _money_mean(F.col("f13"), f12)
        ratio = ratio_half_up(f2, f1, 4).cast("decimal(10,4)")
    else:
        avg_order_30 = F.col("f3").cast("double") / f1
        avg_gap = F.when(gap_n > 0, gap_sum.cast("double") / gap_n).otherwise(F.lit(0.0))
        avg_life = F.col("f13").cast("double") / f12
        ratio = f2.cast("double") / f1
    return [
        f1.cast("int").alias("orders_count_30"),
        f2.cast("int").alias("orders_count_7"),
        F.col("f3").cast("decimal(14,2)").alias("total_spent_30"),
        avg_order_30.alias("avg_order_30"),
        F.col("f5").cast("int").alias("unique_products_30"),
        F.col("f6").cast("int").alias("active_days_30"),
        F.coalesce(F.col("f7"), F.lit(0)).cast("int").alias("active_days_7"),
        whole_days(F.col("last_w"), recency_to).cast("int").alias("days_since_last_order"),
        F.coalesce(F.col("f9"), F.lit(0.0)).cast("decimal(14,2)").alias("std_order_value"),
        avg_gap.alias("avg_days_between_orders"),
        whole_days(F.col("first_life"), cutoff).cast("int").alias("customer_lifetime_days"),
        f12.cast("int").alias("total_orders_count"),
        F.col("f13").cast("decimal(14,2)").alias("total_spent_lifetime"),
        avg_life.alias("avg_order_lifetime"),
        ratio.alias("order_frequency_ratio"),
    ]


def buyers_between(warehouse: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Distinct customers with a warehouse line in ``[start, end)``."""
    ts = F.col("invoicedate")
    return (
        warehouse.where((ts >= ts_literal(start)) & (ts < ts_literal(end)))
        .groupBy("customerid").agg(F.lit(1).alias("target"))
    )


def label_range(max_time: dt.datetime, windows: Windows, rule: str = "max") -> tuple[dt.datetime, dt.datetime]:
    """Label window: ``[M - t_start, M - t_end)`` (rule ``max``) or ``[C + t_end, C + t_start)`` (``cutoff``)."""
    if rule == "max":
        return max_time - dt.timedelta(days=windows.t_start), max_time - dt.timedelta(days=windows.t_end)
    cutoff = max_time - dt.timedelta(days=windows.f_end)
    return cutoff + dt.timedelta(days=windows.t_end), cutoff + dt.timedelta(days=windows.t_start)


def attach_label(features: DataFrame, buyers: DataFrame, name: str = "target") -> DataFrame:
    """Left-join the buyer set: 1 for buyers, 0 otherwise."""
    return features.join(buyers.withColumnRenamed("target", "_hit"), "customerid", "left").withColumn(
        name, F.coalesce(F.col("_hit"), F.lit(0)).cast("int")
    ).drop("_hit")


def has_window_lines(warehouse: DataFrame, max_time: dt.datetime, windows: Windows) -> bool:
    """Whether any warehouse line lies in the feature window (cheap, pushed-down probe)."""
    a = Anchors.resolve(max_time, windows)
    ts = F.col("invoicedate")
    probe = warehouse.where((ts >= ts_literal(a.window_start)) & (ts < ts_literal(a.cutoff)))
    return not probe.select("customerid").isEmpty()


def labelled_set(
    warehouse: DataFrame,
    windows: Windows,
    *,
    rule: str = "max",
    recency_to: str = "max",
    stored_types: bool = False,
    as_of: dt.datetime | None = None,
    require_rows: bool = True,
) -> DataFrame:
    """Features plus ``target`` (bought again in the label window)."""
    m = require_max_time(warehouse, as_of)
    if require_rows and not has_window_lines(warehouse, m, windows):
        raise ValueError("empty labelled set: no customer has a line in the feature window")
    feats = customer_features(warehouse, windows, recency_to=recency_to, stored_types=stored_types, as_of=m)
    start, end = label_range(m, windows, rule)
    return attach_label(feats, buyers_between(warehouse, start, end))


def training_set(warehouse: DataFrame, windows: Windows, as_of: dt.datetime | None = None) -> DataFrame:
    """Training rows: features to M (unrounded averages) and the label from M."""
    return labelled_set(warehouse, windows, rule="max", recency_to="max", stored_types=False, as_of=as_of)


def scoring_set(warehouse: DataFrame, windows: Windows, as_of: dt.datetime | None = None) -> DataFrame:
    """Scoring rows: the training features without a label; empty is an error."""
    m = require_max_time(warehouse, as_of)
    if not has_window_lines(warehouse, m, windows):
        raise ValueError("empty scoring set: no customer has a line in the feature window")
    return customer_features(warehouse, windows, recency_to="max", stored_types=False, as_of=m)


def stored_training_set(warehouse: DataFrame, windows: Windows, as_of: dt.datetime | None = None) -> DataFrame:
    """The cutoff-anchored feature table with the label counted forward from C."""
    return labelled_set(
        warehouse, windows, rule="cutoff", recency_to="cutoff", stored_types=True, as_of=as_of, require_rows=False
    )


def class_balance(labelled: DataFrame) -> DataFrame:
    """Rows and share per target value present."""
    counts = labelled.groupBy("target").agg(F.count(F.lit(1)).alias("rows"))
    total = labelled.agg(F.count(F.lit(1)).alias("_all"))
    return counts.crossJoin(total).select(
        F.col("target").cast("int").alias("target"),
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") / F.col("_all")).alias("share"),
    )


def label_variant_diff(warehouse: DataFrame, windows: Windows, as_of: dt.datetime | None = None) -> DataFrame:
    """Spine customers whose label from M and label from C disagree."""
    m = require_max_time(warehouse, as_of)
    spine = training_set(warehouse, windows, as_of=m).select("customerid")
    s1, e1 = label_range(m, windows, "max")
    s2, e2 = label_range(m, windows, "cutoff")
    both = attach_label(
        attach_label(spine, buyers_between(warehouse, s1, e1), "target_from_max"),
        buyers_between(warehouse, s2, e2),
        "target_from_cutoff",
    )
    return both.where(F.col("target_from_max") != F.col("target_from_cutoff"))


def label_rates_by_shift(
    warehouse: DataFrame, base: Windows, shifts: list[int], as_of: dt.datetime | None = None
) -> DataFrame:
    """Population and positive rate of the labelled set for each window shift.

    Only the spine and the label are needed.  One scan tags each line with the
    shifts whose feature or label window holds it (at most one tag per shift),
    so the shifts share the scan and the per-customer aggregation.
    """
    m = require_max_time(warehouse, as_of)
    ts = F.col("invoicedate")
    tags = []
    for s in shifts:
        w = base.shifted(s)
        f_lo, f_hi = m - dt.timedelta(days=w.f_start), m - dt.timedelta(days=w.f_end)
        t_lo, t_hi = label_range(m, w, "max")
        in_f = (ts >= ts_literal(f_lo)) & (ts < ts_literal(f_hi))
        in_t = (ts >= ts_literal(t_lo)) & (ts < ts_literal(t_hi))
        tags.append(F.struct(F.lit(s).alias("shift_days"), in_f.alias("in_f"), in_t.alias("in_t")))
    tagged = warehouse.select("customerid", F.explode(F.array(*tags)).alias("t")).where(F.col("t.in_f") | F.col("t.in_t"))
    per_customer = tagged.groupBy(F.col("t.shift_days").alias("shift_days"), "customerid").agg(
        F.max(F.col("t.in_f")).alias("in_f"), F.max(F.col("t.in_t")).alias("in_t")
    )
    counts = per_customer.where("in_f").groupBy("shift_days").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("in_t")).alias("positives")
    )
    grid = warehouse.sparkSession.createDataFrame([(s,) for s in shifts], "shift_days int")
    out = F.broadcast(grid).join(counts, "shift_days", "left")
    return out.select(
        F.col("shift_days").cast("int").alias("shift_days"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.try_divide(F.col("positives").cast("double"), F.col("customers")).alias("positive_rate"),
    )
