"""Tests for joining counts and category codes into the feature matrix, using synthetic logs."""

import pytest
from pyspark.sql import functions as F

from cartcast.features import table
from cartcast.operators.lookup import Lookup
from cartcast.sources.logs import read_clicks, read_table
from cartcast.sources.scratch import stage
from tests.compare import collect_rows
from tests.test_plans import get_shuffled_columns


def is_small(lookup):
    """Treat a lookup as broadcastable unless it contains user codes or per-day item codes."""
    columns = set(lookup.table.columns)
    return "_code_user_id" not in columns and not {"day", "_code_item_id"} <= columns


def test_encoded_clicks_shuffle_once_when_only_user_cardinality_is_high(
    spark, odd_dir, configure, monkeypatch
):
    clicks_df = read_clicks(spark, odd_dir)
    blocked_shops_df = read_table(spark, odd_dir, "blocked_shops")
    expected = sorted(collect_rows(table.feature_matrix(clicks_df, blocked_shops_df)))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(Lookup, "fits_broadcast", is_small)
    staged_dfs = []
    monkeypatch.setattr(table, "stage", lambda df: staged_dfs.append(df) or stage(df))
    assert (
        sorted(collect_rows(table.feature_matrix(clicks_df, blocked_shops_df)))
        == expected
    )
    (shuffled_columns,) = [
        columns
        for columns in get_shuffled_columns(staged_dfs[-1])
        if "row_seq" in columns
    ]
    assert shuffled_columns & set(table.CATEGORICAL) == {"user_id"}


@pytest.mark.parametrize(
    ("absent", "count"),
    [
        ("item_id", "item_count"),
        ("user_id", "user_shop_count"),
        ("shop_id", "user_shop_count"),
    ],
)
def test_null_ids_are_counted_as_one_group(
    spark, signal_dir, monkeypatch, absent, count
):
    id_columns = {
        name: F.lit(None if name == absent else 1).cast("bigint")
        for name in ("item_id", "user_id", "shop_id")
    }
    monkeypatch.setattr(table, "scale_within", lambda encoded_df, *_: encoded_df)
    # Fill null review rates; otherwise those clicks would be counted and then dropped.
    clicks_df = (
        read_clicks(spark, signal_dir)
        .withColumns(id_columns)
        .fillna({"shop_review_positive_rate": 1.0})
    )
    matrix_df = table.feature_matrix(
        clicks_df, spark.range(0).toDF("shop_id"), keep=["day"]
    )
    daily_counts = collect_rows(matrix_df.groupBy("day", count).count())
    assert daily_counts
    assert all(
        feature_value == row_count for _, feature_value, row_count in daily_counts
    )
