"""Feature, label and profile reports against the reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from basketflow.plans import feature_reports, reference_sql as sql
from tests.oracle import assert_matches, duck

CASES = [
    (feature_reports.customer_features_snapshot, sql.CUSTOMER_FEATURES_SNAPSHOT_SQL),
    (feature_reports.scoring_features, sql.SCORING_FEATURES_SQL),
    (feature_reports.training_set, sql.TRAINING_SET_SQL),
    (feature_reports.stored_training_set, sql.STORED_TRAINING_SET_SQL),
    (feature_reports.class_balance, sql.CLASS_BALANCE_SQL),
    (feature_reports.feature_profile, sql.FEATURE_PROFILE_SQL),
]


@pytest.mark.parametrize("report,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, sf_mid, report, reference):
    assert assert_matches(report(spark, sf_mid), duck(sf_mid), reference) > 0
