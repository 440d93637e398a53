"""Tests for feature engineering edge cases, using hand-computed expected values."""

import math

import pytest
from pyspark.sql import functions as F

from cartcast.days import DaySplit, assign_roles
from cartcast.features import stat_maps
from cartcast.features.cleaning import CleaningRules, clean_clicks
from cartcast.features.counts import with_repeat_depth
from cartcast.features.table import FeaturePlan, feature_matrix, feature_table
from cartcast.functions.clock import DEFAULT_CALENDAR
from cartcast.operators.lookup import Lookup
from cartcast.queries.features import build_features
from cartcast.schema import LABEL
from cartcast.sources.logs import read_clicks, read_table, read_train, union_logs
from tests import made_up
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import BIG_ID, timestamp_at


def make_shops_df(spark, *shop_ids):
    return made_up.make_df(
        spark, [{"shop_id": shop_id} for shop_id in shop_ids], {"shop_id": "bigint"}
    )


def test_cleaning_rules_at_boundary_values(spark):
    four_missing = {
        "item_brand_id": -1,
        "item_city_id": None,
        "item_category_list": None,
        "shop_score_service": -1.0,
    }
    cases = [
        ({"item_price_level": 0, LABEL: 1}, False),
        ({"item_price_level": 0}, True),
        ({"item_price_level": 16}, False),
        ({"item_price_level": None, LABEL: 1}, True),
        ({**four_missing, "item_property_list": "-1"}, True),
        ({**four_missing, "user_gender_id": -1}, False),
        ({"shop_id": BIG_ID}, False),
        ({"shop_id": BIG_ID + 1}, True),
        ({"instance_id": 0}, False),
    ]
    log_df = made_up.make_log_df(spark, *(overrides for overrides, _ in cases))
    valid_row_seqs = {
        row.row_seq
        for row in clean_clicks(log_df, make_shops_df(spark, BIG_ID, BIG_ID)).collect()
    }
    assert [i in valid_row_seqs for i in range(len(cases))] == [
        is_valid for _, is_valid in cases
    ]
    assert (
        clean_clicks(
            log_df, make_shops_df(spark), CleaningRules((), (), sparse_from_missing=6)
        ).count()
        == len(cases) - 1
    )


def test_cleaning_is_idempotent(spark, odd_dir):
    blocked_shops_df = read_table(spark, odd_dir, "blocked_shops")
    cleaned_df = clean_clicks(read_train(spark, odd_dir), blocked_shops_df)
    assert_same_rows(
        collect_rows(clean_clicks(cleaned_df, blocked_shops_df)),
        collect_rows(cleaned_df),
    )


@pytest.mark.parametrize(
    ("day", "expected"), [(2, [(3, 6), (3, 6), (4, 4)]), (1, [(4, 4)])]
)
def test_repeat_depth_counts_rows_and_applies_per_day_threshold(spark, day, expected):
    user_ids = [
        user_id for user_id, depth in enumerate((1, 2, 3, 3, 4)) for _ in range(depth)
    ]
    log_df = made_up.make_log_df(
        spark,
        *(
            {"user_id": user_id, "context_timestamp": timestamp_at(day)}
            for user_id in user_ids
        ),
    )
    repeats_df = with_repeat_depth(log_df.select("*", DEFAULT_CALENDAR.day())).filter(
        "user_shop_count > 0 OR user_shop_count_count > 0"
    )
    counts_df = (
        repeats_df.select("user_id", "user_shop_count", "user_shop_count_count")
        .distinct()
        .drop("user_id")
    )
    assert_same_rows(
        collect_rows(counts_df),
        [(depth, math.log(row_count)) for depth, row_count in expected],
    )


@pytest.mark.parametrize(
    ("days", "cycle", "past"),
    [
        (DaySplit(), [2, 3, 4, 5, 6, 7, 1, 2], [None, 1, 2, 3, 4, 5, 6, 7]),
        (
            DaySplit(labelled=(3, 4, 5), train=(3,), test=(6,)),
            [4, 5, 3, 4],
            [None, 3, 4, 5],
        ),
    ],
)
def test_daily_stat_maps_use_next_or_previous_day(spark, days, cycle, past):
    # Day d has d clicks, so the joined count identifies the source day.
    log_df = made_up.make_log_df(
        spark,
        *(
            {"context_timestamp": timestamp_at(day)}
            for day in range(1, 9)
            for _ in range(day)
        ),
    )
    clicks_df = assign_roles(union_logs({"train": log_df, "test_a": log_df}), days)

    def get_source_days(enriched_df):
        return [
            source_day
            for _, source_day in sorted(
                collect_rows(
                    enriched_df.select("day", "collected_level_count").distinct()
                )
            )
        ]

    assert (
        get_source_days(
            stat_maps.join_stat_maps(
                clicks_df, Lookup.of(stat_maps.fit_maps(log_df, days)), days
            )
        )
        == cycle
    )
    assert (
        get_source_days(
            stat_maps.join_past_stat_maps(
                clicks_df, Lookup.of(stat_maps.fit_past_maps(log_df, days))
            )
        )
        == past
    )


def test_lookups_are_computed_before_cleaning_and_counts_after(spark):
    train_df = made_up.make_log_df(
        spark,
        {},
        {"instance_id": 0, LABEL: 1},
        {"shop_review_positive_rate": None},
        {"user_id": 2},
    )
    test_df = made_up.make_log_df(spark, {"context_timestamp": timestamp_at(8)}).drop(
        LABEL
    )
    features_df = feature_table(
        union_logs({"train": train_df, "test_a": test_df, "test_b": test_df}),
        make_shops_df(spark),
    )
    assert sorted(
        collect_rows(
            features_df.select("split", "row_seq", "user_count", "item_price_rate")
        )
    ) == [
        ("test_a", 0, 2, 0.25),
        ("test_b", 0, 2, 0.25),
        ("train", 0, 2, 0.25),
        ("train", 3, 1, 0.25),
    ]


def test_leak_free_plan_prevents_validation_label_leakage(spark, small_dir):
    clicks_df = read_clicks(spark, small_dir).filter("item_price_level > 0")
    flipped_df = clicks_df.withColumn(
        LABEL,
        F.when(DEFAULT_CALENDAR.on_days([7]), 1 - F.col(LABEL)).otherwise(F.col(LABEL)),
    )

    def collect_features(build_fn, df, plan):
        return sorted(
            collect_rows(
                build_fn(df, make_shops_df(spark), plan)
                .filter("role <> 'test'")
                .drop(LABEL)
            )
        )

    leak_free_plan = FeaturePlan(leak_free=True, scale_by_train=True)
    assert collect_features(
        feature_matrix, clicks_df, leak_free_plan
    ) == collect_features(feature_matrix, flipped_df, leak_free_plan)
    assert collect_features(
        feature_table, clicks_df, FeaturePlan()
    ) != collect_features(feature_table, flipped_df, FeaturePlan())


def test_feature_table_is_partitioned_by_configured_role_and_day(
    spark, small_dir, tmp_path, caplog
):
    caplog.set_level("INFO", "cartcast")
    days = DaySplit(train=(1, 2, 3), validation=(6,), dropped=(1,))
    build_features(spark, small_dir, str(tmp_path), FeaturePlan(days))
    partitions = {
        f"{day_dir.parent.name}/{day_dir.name}"
        for day_dir in tmp_path.glob("features/*/role=*/day=*")
    }
    assert partitions == {
        "role=train/day=2",
        "role=train/day=3",
        "role=validation/day=6",
        "role=test/day=8",
    }
    assert any(
        message.startswith("validation") and "to 2018-09-23" in message
        for message in caplog.messages
    )
