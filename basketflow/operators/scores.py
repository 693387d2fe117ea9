"""Score history: retry-safe dedup, decisions and segments, reports and backtests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from basketflow.functions.timecalc import days_after, ts_literal
from basketflow.operators.lookup import small_lookup
from basketflow.operators.profiles import STATS, any_over, change_pct, profile_by
from basketflow.params import DECISION_THRESHOLD, DRIFT_THRESHOLD_PCT, OUTCOME_HORIZON_DAYS, SEGMENT_HIGH, SEGMENT_MEDIUM

# Decision thresholds of the sweep: 0.05, 0.10, ..., 0.95 as the nearest doubles.
SWEEP_THRESHOLDS = [round(0.05 * k, 2) for k in range(1, 20)]
# Lower edges of calibration bins 1..9: 0.1, ..., 0.9 as the nearest doubles.
CALIBRATION_EDGES = [round(0.1 * k, 1) for k in range(1, 10)]
# Probability buckets used to split rank computations of one run across tasks.
RANK_BUCKETS = 1024


def dedup_scores(history: DataFrame, by_customer: bool = False) -> DataFrame:
    """One row per (run, customer): the latest write wins, ties to the larger probability.

    ``by_customer`` brings all scores of a customer into one task, so that what follows per customer moves none again.
    """
    rows = history.repartition("customerid") if by_customer else history
    best = rows.groupBy("run_id", "customerid").agg(F.max(F.struct("scored_at", "probability", "model_id")).alias("s"))
    return best.select("run_id", "customerid", "s.model_id", "s.probability", "s.scored_at")


def run_times(scores: DataFrame) -> DataFrame:
    """Per run: its model and run time (earliest write)."""
    return scores.groupBy("run_id").agg(
        F.min("model_id").alias("model_id"), F.min("scored_at").alias("run_time")
    )


def segment_of(probability: Column, high: float = SEGMENT_HIGH, medium: float = SEGMENT_MEDIUM) -> Column:
    """'high' at or above ``high``, 'medium' at or above ``medium``, else 'low'."""
    return (
        F.when(probability >= F.lit(high), F.lit("high"))
        .when(probability >= F.lit(medium), F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def decide(probability: Column, threshold: Column) -> Column:
    """1 at or above a valid threshold in [0, 1], else 0; NULL for a missing or invalid threshold."""
    valid = threshold.isNotNull() & (threshold >= 0) & (threshold <= 1)
    return F.when(valid, (probability >= threshold).cast("int"))


def segment_assignment(scores: DataFrame, registry: DataFrame) -> DataFrame:
    """Decisions with each model's registered threshold, and segments independent of it."""
    thresholds = small_lookup(registry.select("model_id", "threshold"))
    joined = scores.join(thresholds, "model_id", "left")
    return joined.select(
        "run_id", "customerid", "model_id", "probability",
        decide(F.col("probability"), F.col("threshold")).alias("prediction"),
        segment_of(F.col("probability")).alias("segment"),
    )


def _whole_pct(n: Column, d: Column) -> Column:
    return F.bround(F.lit(100.0) * n / d, 0).cast("int")


def segment_report(assigned: DataFrame) -> DataFrame:
    """Per run and segment: size, whole-percent share, mean probability, decision mix."""
    per_run = assigned.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("run_customers"),
        F.count_if(F.col("prediction").isNull()).alias("undecided"),
    ).where(F.col("undecided") == 0)
    seg = assigned.groupBy("run_id", "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("probability").alias("_mean"),
        F.count_if(F.col("prediction") == 0).alias("_p0"),
        F.count_if(F.col("prediction") == 1).alias("_p1"),
    )
    j = seg.join(per_run, "run_id")
    return j.select(
        "run_id", "segment", F.col("customers").cast("bigint").alias("customers"),
        _whole_pct(F.col("customers"), F.col("run_customers")).alias("share_pct"),
        F.bround("_mean", 2).alias("mean_probability"),
        _whole_pct(F.col("_p0"), F.col("customers")).alias("pred_0_pct"),
        _whole_pct(F.col("_p1"), F.col("customers")).alias("pred_1_pct"),
    )


def scoring_run_summary(assigned: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per run: model, size, probability range, decision counts, start time."""
    started = scores.groupBy("run_id").agg(F.min("scored_at").alias("started_at"))
    summary = assigned.groupBy("run_id").agg(
        F.min("model_id").alias("model_id"),
        F.count(F.lit(1)).alias("rows_count"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
        F.avg("probability").alias("mean_probability"),
        F.count_if(F.col("prediction") == 1).alias("predicted_1"),
        F.count_if(F.col("prediction") == 0).alias("predicted_0"),
    )
    return summary.join(started, "run_id")


def current_scores(assigned: DataFrame, scores: DataFrame) -> DataFrame:
    """Each customer's score from its latest run (by run time, then run id)."""
    times = small_lookup(run_times(scores).select("run_id", "run_time"))
    rows = assigned.join(times, "run_id")
    cols = ["run_id", "model_id", "probability", "prediction", "segment", "run_time"]
    best = rows.groupBy("customerid").agg(F.max_by(F.struct(*cols), F.struct("run_time", "run_id")).alias("c"))
    return best.select("customerid", *[F.col(f"c.{c}").alias(c) for c in cols])


def family_run_order(scores: DataFrame, registry: DataFrame) -> DataFrame:
    """Runs with a known model, each with its predecessor in the same model family."""
    runs = run_times(scores).join(small_lookup(registry.select("model_id", "model_name")), "model_id")
    # One row per run: the per-family window is bounded by the number of runs.
    order = Window.partitionBy("model_name").orderBy("run_time", "run_id")
    return runs.withColumn("prev_run_id", F.lag("run_id").over(order))


def segment_migration(assigned: DataFrame, scores: DataFrame, registry: DataFrame) -> DataFrame:
    """Customers per (previous segment, segment) between consecutive runs of a family."""
    runs = small_lookup(
        family_run_order(scores, registry).where(F.col("prev_run_id").isNotNull())
        .select("model_name", "run_id", "prev_run_id")
    )
    now = assigned.select("run_id", "customerid", F.col("segment").alias("to_segment")).join(runs, "run_id")
    before = assigned.select(
        F.col("run_id").alias("prev_run_id"), "customerid", F.col("segment").alias("from_segment")
    )
    pairs = now.join(before, ["prev_run_id", "customerid"])
    return pairs.groupBy("model_name", "run_id", "prev_run_id", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers")
    )


def score_distribution_drift(scores: DataFrame, registry: DataFrame, threshold: float = DRIFT_THRESHOLD_PCT) -> DataFrame:
    """Runs whose probability profile moved more than ``threshold`` percent from the family's previous run."""
    prof = profile_by(scores, ["run_id"], "probability")
    runs = family_run_order(scores, registry).select("model_name", "run_id", "prev_run_id")
    cur = prof.join(runs, "run_id").where(F.col("prev_run_id").isNotNull())
    prev = prof.select(F.col("run_id").alias("prev_run_id"), *[F.col(f"{s}_value").alias(f"p_{s}") for s in STATS])
    j = cur.join(prev, "prev_run_id")
    diffs = [change_pct(F.col(f"{s}_value"), F.col(f"p_{s}")).alias(f"{s}_diff_pct") for s in STATS]
    out = j.select("model_name", "run_id", "prev_run_id", *diffs)
    return out.withColumn("is_drift", any_over([F.col(f"{s}_diff_pct") for s in STATS], threshold))


def activity_days(warehouse: DataFrame) -> DataFrame:
    """Per customer: the earliest and latest line time of each day with lines.

    An array has an entry for each calendar day at most, whatever one customer buys.
    """
    days = warehouse.groupBy("customerid", F.to_date("invoicedate").alias("day")).agg(
        F.min("invoicedate").alias("first_ts"), F.max("invoicedate").alias("last_ts")
    )
    return days.groupBy("customerid").agg(F.collect_list(F.struct("first_ts", "last_ts")).alias("days"))


def realised_outcomes(
    scores: DataFrame, warehouse: DataFrame, max_time: dt.datetime, horizon_days: int = OUTCOME_HORIZON_DAYS
) -> DataFrame:
    """Scores of runs whose horizon has passed, with ``outcome``: bought in ``[T, T + horizon)``.

    ``T`` is the run time.  The score history grows with runs times customers, so it is the table to move
    least: scores that lie together by customer (see :func:`dedup_scores`) stay where they are and meet
    one row of activity days per customer.
    """
    if horizon_days < 1:
        raise ValueError("the horizon must be a day or longer")
    end = days_after(F.col("run_time"), horizon_days)
    times = run_times(scores).select("run_id", "run_time").where(end <= ts_literal(max_time))
    scored = scores.join(F.broadcast(times), "run_id")  # one row for each run
    # A day is no longer than the horizon: if its lines begin before the end and last until the start, one lies inside.
    bought = F.exists("days", lambda d: (d["last_ts"] >= F.col("run_time")) & (d["first_ts"] < end))
    return scored.join(activity_days(warehouse), "customerid", "left").select(
        *scored.columns, F.coalesce(bought, F.lit(False)).cast("int").alias("outcome")
    )


def rank_auc(df: DataFrame, keys: list[str], score: str = "probability", label: str = "outcome") -> DataFrame:
    """Per key: positives, negatives and exact ROC AUC (ties count half; NULL for one class).

    Rows collapse to distinct scores first; the negatives ranked below each score
    come from a cumulative sum within probability buckets plus a cumulative sum
    over per-bucket totals, so no task has to sort a whole run.
    """
    keyed = df if keys else df.withColumn("_all", F.lit(1))
    ks = keys if keys else ["_all"]
    s = F.col(score).cast("double")
    by_score = keyed.groupBy(*ks, s.alias("_s")).agg(
        F.sum(F.col(label).cast("bigint")).alias("_pos"),
        F.sum((1 - F.col(label)).cast("bigint")).alias("_neg"),
    ).withColumn("_b", F.least(F.greatest(F.floor(F.col("_s") * RANK_BUCKETS), F.lit(0)), F.lit(RANK_BUCKETS)))
    inner = Window.partitionBy(*ks, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    within = by_score.withColumn("_neg_in", F.coalesce(F.sum("_neg").over(inner), F.lit(0)))
    buckets = by_score.groupBy(*ks, "_b").agg(F.sum("_neg").alias("_bneg"))
    outer = Window.partitionBy(*ks).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(*ks, "_b", F.coalesce(F.sum("_bneg").over(outer), F.lit(0)).alias("_neg_before"))
    ranked = within.join(buckets, [*ks, "_b"])
    twice_u = F.col("_pos") * (2 * (F.col("_neg_before") + F.col("_neg_in")) + F.col("_neg"))
    agg = ranked.groupBy(*ks).agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"), F.sum(twice_u).alias("_u2")
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_u2").cast("double") / (F.lit(2.0) * F.col("positives") * F.col("negatives")),
    )
    out = agg.select(*ks, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"), auc.alias("auc"))
    return out if keys else out.drop("_all")


def backtest_auc(outcomes: DataFrame) -> DataFrame:
    """Per backtested run: model, customers, positives and realised AUC."""
    auc = rank_auc(outcomes, ["run_id"])
    models = outcomes.groupBy("run_id").agg(F.min("model_id").alias("model_id"))
    return auc.join(models, "run_id").select(
        "run_id", "model_id",
        (F.col("positives") + F.col("negatives")).cast("bigint").alias("customers"),
        "positives", "auc",
    )


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))


def confusion(df: DataFrame, keys: list[str], predicted: Column, label: str = "outcome") -> DataFrame:
    """tp, fp, fn, tn per key."""
    y = F.col(label) == 1
    return df.groupBy(*keys).agg(
        F.count_if(predicted & y).alias("tp"),
        F.count_if(predicted & ~y).alias("fp"),
        F.count_if(~predicted & y).alias("fn"),
        F.count_if(~predicted & ~y).alias("tn"),
    )


def class_report_rows(conf: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and class '0'/'1': precision, recall, f1, support; undefined ratios are 0."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    p1, r1 = _safe_ratio(tp, tp + fp), _safe_ratio(tp, tp + fn)
    p0, r0 = _safe_ratio(tn, tn + fn), _safe_ratio(tn, tn + fp)
    rows = conf.select(
        *keys,
        F.array(
            F.struct(F.lit("0").alias("label"), p0.alias("precision"), r0.alias("recall"),
                     _f1(p0, r0).alias("f1"), (tn + fp).cast("bigint").alias("support")),
            F.struct(F.lit("1").alias("label"), p1.alias("precision"), r1.alias("recall"),
                     _f1(p1, r1).alias("f1"), (tp + fn).cast("bigint").alias("support")),
        ).alias("_rows"),
    )
    return rows.select(*keys, F.inline("_rows"))


def classification_by_run(outcomes: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Per run and class: precision, recall, f1 and support of decisions at ``threshold``."""
    conf = confusion(outcomes, ["run_id"], F.col("probability") >= F.lit(threshold))
    return class_report_rows(conf, ["run_id"])


def threshold_sweep(outcomes: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall per run at each sweep threshold.

    Each score is binned once by how many thresholds it reaches; cumulative
    counts over at most twenty bins give every threshold without re-scanning.
    """
    p = F.col("probability")
    level = sum(((p >= F.lit(t)).cast("int") for t in SWEEP_THRESHOLDS), F.lit(0))
    bins = outcomes.groupBy("run_id", level.alias("level")).agg(
        F.count_if(F.col("outcome") == 1).alias("pos"), F.count_if(F.col("outcome") == 0).alias("neg")
    )
    spark = outcomes.sparkSession
    grid = F.broadcast(spark.createDataFrame([(i + 1, t) for i, t in enumerate(SWEEP_THRESHOLDS)], "j int, threshold double"))
    reach = F.col("level") >= F.col("j")
    counts = bins.crossJoin(grid).groupBy("run_id", "threshold").agg(
        F.sum(F.when(reach, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(reach, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~reach, F.col("pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(~reach, F.col("neg")).otherwise(0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c).cast("bigint") for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "run_id", "threshold", tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn"),
        F.try_divide(tp.cast("double"), (tp + fp).cast("double")).alias("precision"),
        F.try_divide(tp.cast("double"), (tp + fn).cast("double")).alias("recall"),
    )


def calibration_by_decile(outcomes: DataFrame) -> DataFrame:
    """Per run and non-empty probability bin: customers, mean probability, realised rate."""
    p = F.col("probability")
    bin_no = sum(((p >= F.lit(e)).cast("int") for e in CALIBRATION_EDGES), F.lit(0))
    return outcomes.groupBy("run_id", bin_no.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("outcome").cast("double")).alias("observed_rate"),
    )


def segment_outcome_rates(assigned_outcomes: DataFrame) -> DataFrame:
    """Per run and segment: customers, buyers, repeat rate and mean probability."""
    return assigned_outcomes.groupBy("run_id", "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("outcome") == 1).alias("buyers"),
        F.avg(F.col("outcome").cast("double")).alias("repeat_rate"),
        F.avg("probability").alias("mean_probability"),
    )


def model_family_backtest(auc_runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Per model family: backtested runs and their realised AUC next to the registered AUC."""
    reg = small_lookup(registry.select("model_id", "model_name", "roc_auc"))
    j = auc_runs.join(reg, "model_id")
    return j.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("auc").alias("runs_with_auc"),
        F.avg("auc").alias("mean_auc"),
        F.min("auc").alias("min_auc"),
        F.max("auc").alias("max_auc"),
        F.avg("roc_auc").alias("registered_auc_mean"),
    )
