"""Contract tests for the built-in model queries, using synthetic logs with a known signal."""

import inspect
import math
from dataclasses import replace
from statistics import fmean

import pytest

from cartcast.features.table import CATEGORICAL, CONTINUOUS
from cartcast.queries import get_query_catalog

FIT_METRICS_SCHEMA = "clicks bigint, mean_score double, trade_rate double, loss double"
EXPECTED_SCHEMAS = {
    "predict_conversions": "row_seq bigint, instance_id bigint, predicted_score double",
    "train_early_stop": (
        "trees int, validation_loss double, is_best boolean, learning_rate double, max_trees int, patience int"
    ),
    "write_validation_report": "row_seq bigint, pred double, index bigint, truth int",
    "score_calibration": f"band int, {FIT_METRICS_SCHEMA}",
    "feature_importance": "feature string, split_count bigint, trees int, position int",
    "predict_proba": "split string, row_seq bigint, role string, is_trade int, predicted_score double",
    "refit_full": f"role string, day int, {FIT_METRICS_SCHEMA}",
    "feature_ablation": (
        "variant string, feature_count int, train_rows bigint, validation_rows bigint, best_trees int, "
        "validation_loss double, loss_change double"
    ),
    "tune_tree_settings": (
        "trial int, max_leaves int, max_depth int, learning_rate double, column_share double, row_share double, "
        "patience int, partitions int, best_trees int, validation_loss double, is_best boolean"
    ),
}
FEATURE_NAMES = """
    item_id item_brand_id item_city_id user_id user_age_level user_occupation_id context_page_id shop_id effe_th
    category_1 category_2 property_0 property_1 property_2 predict_category_0
    shop_review_num_level shop_review_positive_rate shop_score_service shop_star_rate item_count item_sales_level
    item_pv_level len_item_category len_item_property len_predict_category_property collected_level_count
    item_price_rate user_count user_star_level_ user_shop_count user_shop_count_count gender_trade_rate dow hour_count
""".split()


def mean_log_loss(score_label_pairs):
    return fmean(
        -math.log(score if label else 1 - score) for score, label in score_label_pairs
    )


def test_feature_names_and_order_match_expected():
    assert (list(CATEGORICAL), list(CONTINUOUS)) == (
        FEATURE_NAMES[:15],
        FEATURE_NAMES[15:],
    )


def test_queries_default_to_20000_max_trees():
    query_params = [
        inspect.signature(query).parameters for query in get_query_catalog().values()
    ]
    assert [
        params["settings"].default.max_trees
        for params in query_params
        if "settings" in params
    ] == [20_000] * 13


def test_default_training_stops_early_after_patience_rounds(spark, small_dir):
    loss_curve = (
        get_query_catalog()["train_early_stop"](spark, small_dir)
        .orderBy("trees")
        .collect()
    )
    best_row = min(loss_curve, key=lambda row: row.validation_loss)
    assert {row[3:] for row in loss_curve} == {(0.1, 20_000, 15)}
    assert [row.trees for row in loss_curve] == list(range(1, best_row.trees + 16))
    assert [row for row in loss_curve if row.is_best] == [best_row]
