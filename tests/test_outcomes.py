"""Realised outcomes at the edges of the horizon, and how often scores move for them."""

from __future__ import annotations

import datetime as dt

import pytest

from basketflow.operators.scores import dedup_scores, realised_outcomes

T = dt.datetime(2024, 1, 30, 10, 0, 0)
CASES = {
    1: (T, 1),                                           # a line exactly at T counts
    2: (T - dt.timedelta(microseconds=1), 0),            # just before T does not
    3: (T + dt.timedelta(days=30), 0),                   # exactly at T + 30 days does not
    4: (T + dt.timedelta(days=30, seconds=-1), 1),       # one second before the end counts
    5: (T + dt.timedelta(days=12), 1),                   # a day in the middle counts
    6: (T - dt.timedelta(days=3), 0),                    # an earlier day does not
}


@pytest.mark.parametrize("customer", sorted(CASES))
def test_outcome_edges(spark, customer):
    # Scores and lines made up for the test: one customer per edge case.
    scores = spark.createDataFrame(
        [(1, c, 7, 0.5, T) for c in CASES],
        "run_id bigint, customerid bigint, model_id bigint, probability double, scored_at timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [(c, ts) for c, (ts, _) in CASES.items()] + [(99, T + dt.timedelta(days=60))],
        "customerid bigint, invoicedate timestamp_ntz",
    )
    got = {r["customerid"]: r["outcome"] for r in realised_outcomes(scores, lines, T + dt.timedelta(days=60)).collect()}
    assert got[customer] == CASES[customer][1]


def test_runs_whose_horizon_has_not_passed_are_left_out(spark):
    scores = spark.createDataFrame([(1, 1, 7, 0.5, T)],
                                   "run_id bigint, customerid bigint, model_id bigint, probability double, scored_at timestamp_ntz")
    lines = spark.createDataFrame([(1, T)], "customerid bigint, invoicedate timestamp_ntz")
    assert realised_outcomes(scores, lines, T + dt.timedelta(days=29)).count() == 0
    assert realised_outcomes(scores, lines, T + dt.timedelta(days=30)).count() == 1


def test_scores_move_once(spark):
    # Scores and lines made up for the test: customer 1 has a retried write.
    history = spark.createDataFrame(
        [(1, 1, 7, 0.5, T), (1, 1, 7, 0.9, T + dt.timedelta(minutes=1)), (1, 2, 7, 0.4, T + dt.timedelta(minutes=2))],
        "run_id bigint, customerid bigint, model_id bigint, probability double, scored_at timestamp_ntz",
    )
    lines = spark.createDataFrame([(1, T), (2, T + dt.timedelta(days=3))], "customerid bigint, invoicedate timestamp_ntz")
    found = realised_outcomes(dedup_scores(history, by_customer=True), lines, T + dt.timedelta(days=60))
    assert {(r["customerid"], r["probability"], r["outcome"]) for r in found.collect()} == {(1, 0.9, 0), (2, 0.4, 1)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    moves = {line.split("hashpartitioning(")[1].split(", ENSURE")[0].split(", REPARTITION")[0] for line in plan.splitlines() if "hashpartitioning(" in line}
    assert not [m for m in moves if "run_id" in m and "customerid" in m]
