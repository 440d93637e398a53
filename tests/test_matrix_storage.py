"""Tests for the scratch storage that model queries use to stage their feature matrix once in columnar format."""

from dataclasses import replace
from pathlib import Path

import pytest

from cartcast.features import table
from cartcast.sources.scratch import (
    retain_staged_result,
    scratch_space,
    get_shared_folder,
    stage,
)

QUERIES = (
    "train_early_stop",
    "predict_conversions",
    "refit_full",
    "score_with_saved_model",
    "select_training_days",
    "predict_proba",
    "score_calibration",
    "feature_importance",
    "write_validation_report",
)


def test_retained_files_persist_until_outer_scratch_space_exits(spark):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    initial_paths = set(shared_dir.iterdir())
    with scratch_space():
        with scratch_space():
            retained_df = retain_staged_result(
                stage(stage(spark.range(3))).filter("id > 0")
            )
        assert (
            len(set(shared_dir.iterdir()) - initial_paths),
            retained_df.count(),
        ) == (1, 2)
    assert set(shared_dir.iterdir()) == initial_paths
