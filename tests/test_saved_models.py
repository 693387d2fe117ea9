"""Which model a scoring run takes from the registry."""

from __future__ import annotations

import pytest

from basketflow.plans.training import REGISTRY_SCHEMA, newest_saved_model
from basketflow.session import new_work_dir


def _entry(store, model_id, version, saved, name="repeat_buyer"):
    values = dict.fromkeys(REGISTRY_SCHEMA.names) | {"model_id": model_id, "model_name": name, "model_version": version}
    return values | {"model_path": f"{store}/models/{name}/v{version}" if saved else None}


def test_newest_saved_version_scores_even_after_a_rejected_one(spark):
    store = new_work_dir(spark, "test-registry")
    rows = [_entry(store, 1, 1, True), _entry(store, 2, 2, True), _entry(store, 3, 3, False), _entry(store, 4, 9, True, "other"),
            _entry(store, 5, 8, True) | {"model_path": "/elsewhere/v8"}]
    spark.createDataFrame(rows, REGISTRY_SCHEMA).write.parquet(f"{store}/model_registry")
    assert newest_saved_model(spark, store)["model_id"] == 2


def test_no_saved_model_is_an_error(spark):
    store = new_work_dir(spark, "test-registry")
    spark.createDataFrame([_entry(store, 1, 1, False)], REGISTRY_SCHEMA).write.parquet(f"{store}/model_registry")
    with pytest.raises(LookupError):
        newest_saved_model(spark, store)
