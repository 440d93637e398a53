"""Tests that lookup joins return the same rows under either join strategy and avoid hot-key skew."""

import re

import pytest
from pyspark.sql import functions as F

from cartcast.features.counts import with_counts, with_repeat_depth
from cartcast.operators import lookup
from cartcast.operators.duplicates import flag_repeats, deduplicate_keep_first
from cartcast.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    count_lookup,
    join_lookup,
)
from cartcast.plans.late_clicks import with_late_click_counts
from tests import made_up
from tests.compare import physical_plan, collect_rows

NUM_ROWS = 30_000
NUM_PARTITIONS = 16


@pytest.fixture
def skewed(spark, as_if_large, configure):
    """Return a DataFrame where one hot key covers a third of the rows in each ID column."""
    configure({"spark.sql.shuffle.partitions": str(NUM_PARTITIONS)})
    key_exprs = [
        f"if(id % 3 = 0, -5, id) AS {key}"
        for key in ("instance_id", "user_id", "item_id", "shop_id")
    ]
    return spark.range(NUM_ROWS).selectExpr("id AS row_seq", "1 AS day", *key_exprs)


def assert_partitions_balanced(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS
    assert max(partition_sizes) < 2 * NUM_ROWS / NUM_PARTITIONS


def test_with_counts_distributes_hot_key_across_partitions(skewed):
    result_df = with_counts(skewed)
    assert_partitions_balanced(result_df)
    assert dict(collect_rows(result_df.groupBy("user_count").count())) == {
        NUM_ROWS // 3: NUM_ROWS // 3,
        1: 2 * NUM_ROWS // 3,
    }


@pytest.mark.parametrize("operator", [with_repeat_depth, flag_repeats])
def test_sparse_lookups_avoid_skew_on_hot_and_unmatched_keys(skewed, operator):
    assert_partitions_balanced(operator(skewed))


@pytest.mark.parametrize(
    "key", ["user_id", "nullif(user_id, -5)"], ids=["absent", "null"]
)
def test_join_avoids_skew_when_hot_key_is_missing_from_lookup(spark, skewed, key):
    lookup_table = Lookup.of(
        spark.range(1000).selectExpr("id AS key", "id * 2 AS twice")
    )
    joined_df = join_lookup(
        skewed.selectExpr("row_seq", f"{key} AS key"), lookup_table, ["key"]
    )
    assert_partitions_balanced(joined_df)
    assert joined_df.filter(
        "NOT twice <=> if(key BETWEEN 0 AND 999, key * 2, NULL)"
    ).isEmpty()


@pytest.mark.parametrize(
    "late_rows", ["row_seq IN (0, 1)", "row_seq = 1"], ids=["once", "absent"]
)
def test_late_click_counts_avoid_skew_when_key_is_hot_only_in_stored_data(
    skewed, late_rows
):
    count_expr = F.expr(f"if(user_id = -5, {NUM_ROWS // 3}, 1)")
    stored_df = skewed.withColumns({"user_count": count_expr, "item_count": count_expr})
    assert_partitions_balanced(
        with_late_click_counts(stored_df, skewed.filter(late_rows))
    )


def test_long_hot_keys_are_broadcast_as_hashes(skewed):
    df = skewed.selectExpr("row_seq", "repeat(string(user_id), 100) AS text")
    joined_df = join_lookup(df, count_lookup(df, ["text"], "copies"), ["text"])
    assert_partitions_balanced(joined_df)
    broadcasts = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: (.*)", physical_plan(joined_df)
    )
    assert {re.sub(r"#\d+L", "", columns) for columns in broadcasts} == {
        "[_lookup__key_hash, _salts]"
    }


def test_string_length_counts_toward_broadcast_limit(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: "10000"})
    df = spark.range(20).selectExpr("id AS row_seq", "id AS key")

    def get_join_plan(string_length):
        lookup_df = spark.range(10).selectExpr(
            "id AS key", f"repeat('x', {string_length}) AS text"
        )
        return physical_plan(join_lookup(df, Lookup.of(lookup_df), ["key"]))

    assert "SortMergeJoin" not in get_join_plan(10)
    assert "SortMergeJoin" in get_join_plan(1000)


def test_lookup_rejects_nested_columns(spark):
    with pytest.raises(TypeError, match="nested"):
        Lookup.of(spark.range(1).selectExpr("id", "array(id) AS ids"))


def test_deduplicate_drops_later_duplicates_when_first_row_is_filtered_out(spark):
    log_df = made_up.make_log_df(
        spark, {"instance_id": 7, "is_trade": 1}, {"instance_id": 7}, {"instance_id": 8}
    )
    assert sorted(collect_rows(deduplicate_keep_first(log_df).select("row_seq"))) == [
        (0,),
        (2,),
    ]
    assert collect_rows(
        deduplicate_keep_first(log_df.filter("is_trade = 0"), among=log_df).select(
            "row_seq"
        )
    ) == [(2,)]


@pytest.mark.parametrize("parts", [1, 20])
def test_wide_log_join_avoids_sort_and_bounds_hash_table_size_per_task(
    skewed, monkeypatch, parts
):
    user_counts = count_lookup(skewed, ["user_id"], "clicks")
    monkeypatch.setattr(lookup, "_HASH_TABLE_BYTES", user_counts.size // parts + 1)
    joined_df = join_lookup(skewed, user_counts, ["user_id"])
    plan = physical_plan(joined_df)
    assert "Sort" not in plan
    assert (
        re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)
        == [str(max(parts, NUM_PARTITIONS))] * 2
    )
    assert_partitions_balanced(joined_df)
    assert dict(collect_rows(joined_df.groupBy("clicks").count())) == {
        NUM_ROWS // 3: NUM_ROWS // 3,
        1: 2 * NUM_ROWS // 3,
    }
