"""Tests for physical plan properties that determine performance on large logs."""

import re

import pytest

from cartcast.features import table
from cartcast.features.cleaning import clean_clicks
from cartcast.features.stat_maps import STAT_COLUMNS
from cartcast.operators.lookup import Lookup
from cartcast.queries import get_query_catalog
from cartcast.sources.deliveries import parse_lines
from cartcast.sources.logs import read_clicks, read_table, read_train
from cartcast.sources.scratch import stage
from tests.compare import physical_plan

# Methods above this size are interpreted rather than JIT-compiled, which is several times slower.
JIT_METHOD_LIMIT_BYTES = 8000


def test_widest_stages_stay_under_jit_method_limit(
    spark, small_dir, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": "false"})
    dfs = [parse_lines(read_table(spark, small_dir, "log_lines"))]

    def stage_spy(df):
        dfs.append(df)
        return stage(df)

    monkeypatch.setattr(table, "stage", stage_spy)
    clicks_df = read_clicks(spark, small_dir)
    blocked_shops_df = read_table(spark, small_dir, "blocked_shops")
    dfs += [
        table.feature_table(clicks_df, blocked_shops_df),
        table.feature_matrix(clicks_df, blocked_shops_df),
    ]
    for df in dfs:
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", physical_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < JIT_METHOD_LIMIT_BYTES


def test_cleaning_avoids_shuffle_with_few_duplicates(spark, small_dir):
    plan = physical_plan(
        clean_clicks(
            read_train(spark, small_dir), read_table(spark, small_dir, "blocked_shops")
        )
    )
    assert ") Exchange" not in plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("day_hour_rate", {"context_timestamp", "is_trade"}),
        (
            "repeat_click_conversion",
            {"user_id", "shop_id", "context_timestamp", "is_trade"},
        ),
        ("price_level_rate", {"item_price_level", "is_trade"}),
        ("key_overlap", {"instance_id"}),
    ],
)
def test_reports_prune_columns_and_aggregate_before_shuffle(
    spark, small_dir, name, columns
):
    plan = physical_plan(get_query_catalog()[name](spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert {
        field.split(":")[0] for schema in schemas for field in schema.split(",")
    } == columns
    assert plan.index("partial_count") < plan.index(") Exchange")


def test_head_rows_pushes_down_row_seq_cutoffs(spark, small_dir):
    assert (
        physical_plan(get_query_catalog()["head_rows"](spark, small_dir)).count(
            "LessThanOrEqual(row_seq,"
        )
        == 3
    )


def get_shuffled_columns(df):
    """Return the set of input column names for each shuffle in the physical plan."""
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", physical_plan(df))
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_feature_build_shuffles_clicks_twice_and_scaling_scans_once(
    spark, small_dir, configure, monkeypatch
):
    def is_fixed_size(lookup):
        """Broadcast only lookups that don't grow with the log: rate maps and fixed-cardinality encodings."""
        bounded_columns = {
            "user_age_level",
            "user_occupation_id",
            "context_page_id",
            "effe_th",
            "predict_category_0",
        }
        return bool(
            {*STAT_COLUMNS, *bounded_columns, "stat"} & set(lookup.table.columns)
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(Lookup, "fits_broadcast", is_fixed_size)
    staged_dfs = []
    monkeypatch.setattr(table, "stage", lambda df: staged_dfs.append(df) or stage(df))
    clicks_df = read_clicks(spark, small_dir)
    blocked_shops_df = read_table(spark, small_dir, "blocked_shops")
    features_df = table.feature_table(clicks_df, blocked_shops_df)
    matrix_df = table.feature_matrix(clicks_df, blocked_shops_df)
    for df in (features_df, staged_dfs[-1]):
        assert sum("row_seq" in columns for columns in get_shuffled_columns(df)) == 2
    assert (
        physical_plan(matrix_df).count(") Scan parquet"),
        get_shuffled_columns(matrix_df),
    ) == (1, [])


@pytest.mark.usefixtures("as_if_large")
def test_tfidf_shuffles_clicks_once_without_text_column(spark, small_dir):
    shuffles = get_shuffled_columns(
        get_query_catalog()["property_tfidf"](spark, small_dir)
    )
    assert [columns for columns in shuffles if "row_seq" in columns] == [
        {"row_seq", "text_id", "_salt"}
    ]


def test_filter_rows_pushes_down_predicates(spark, small_dir):
    (filters,) = re.findall(
        "PushedFilters: (.*)",
        physical_plan(get_query_catalog()["filter_rows"](spark, small_dir)),
    )
    assert all(
        name in filters
        for name in ("context_timestamp", "item_price_level", "shop_star_level")
    )


@pytest.mark.parametrize(
    ("name", "scans"), [("functional_dependency", 2), ("conversion_rate", 1)]
)
def test_reports_avoid_redundant_scans(spark, small_dir, name, scans):
    assert (
        physical_plan(get_query_catalog()[name](spark, small_dir)).count(
            ") Scan parquet"
        )
        == scans
    )
