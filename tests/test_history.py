"""Tests for SCD Type 2 history, forward fill, search matches and cold-start item rates."""

from cartcast.features.history import fill_forward, build_scd2_history
from cartcast.features.search import with_search_matches
from cartcast.features.similar_items import new_item_rates
from cartcast.sources.logs import union_logs
from tests import made_up
from tests.compare import collect_rows


def make_user_clicks_df(spark, **clicks_by_split):
    """Build a DataFrame of one user's clicks from (timestamp, gender) pairs for each split."""
    overrides_by_split = {
        split: [
            {"context_timestamp": timestamp, "user_gender_id": gender}
            for timestamp, gender in clicks
        ]
        for split, clicks in clicks_by_split.items()
    }
    return union_logs(
        {
            split: made_up.make_log_df(spark, *rows)
            for split, rows in overrides_by_split.items()
        }
    )


def test_scd2_history_versions_reverted_values_and_orders_labelled_clicks_first_on_ties(
    spark,
):
    clicks_df = make_user_clicks_df(
        spark, test_a=[(20, -1), (30, 0)], train=[(20, None), (10, 0), (15, None)]
    )
    history_df = build_scd2_history(clicks_df, "user_id", ["user_gender_id"]).drop(
        "user_id"
    )
    expected = [
        (1, 10, 15, 1, 0),
        (2, 15, 20, 2, None),
        (3, 20, 30, 1, -1),
        (4, 30, None, 1, 0),
    ]
    assert sorted(collect_rows(history_df)) == expected


def test_fill_forward_breaks_ties_by_min_value_and_ignores_future_values(spark):
    clicks_df = make_user_clicks_df(
        spark,
        train=[(5, -1), (10, None), (10, 2), (99, -1), (100, 0)],
        test_b=[(10, 1)],
    )
    filled_df = fill_forward(clicks_df).filter("split = 'train'").orderBy("row_seq")
    expected = [(-1, 0, 1), (1, 1, 0), (2, 0, 0), (1, 1, 0), (0, 0, 0)]
    assert (
        collect_rows(
            filled_df.select("user_gender_id", "filled_count", "missing_count")
        )
        == expected
    )


def test_search_matches_count_distinct_non_missing_tokens(spark):
    item_lists = {"item_category_list": "a;b;-1;", "item_property_list": "p;q:r;-1"}
    predictions = (";a:p,p,x;-1:q:r,-1,;b;b:y", None)
    clicks_df = made_up.make_log_df(
        spark,
        *({**item_lists, "predict_category_property": text} for text in predictions)
    )
    assert collect_rows(with_search_matches(clicks_df).drop(*clicks_df.columns)) == [
        (2, 4, 4, 2, 0.5),
        (0, None, 0, 0, None),
    ]


def test_new_item_rates_use_nearest_neighbours_across_blocks(spark):
    properties_by_item = {
        1: "a;b;c",
        2: "a;x",
        3: "a;y",
        4: "-1;",
        5: "a;a;b;",
        **dict.fromkeys(range(6, 40), "a;x;y;z"),
    }
    train_rows = [
        {"item_id": item_id, "item_property_list": text, "is_trade": int(item_id == 2)}
        for item_id, text in properties_by_item.items()
    ]
    new_item_rows = [
        {"item_id": 50, "item_property_list": text} for text in ("outdated", "b;a;-1")
    ]
    new_item_rows += [
        {"item_id": 51, "item_property_list": "a", "item_price_level": None}
    ]
    clicks_df = union_logs(
        {
            "train": made_up.make_log_df(spark, *train_rows),
            "test_a": made_up.make_log_df(spark, *new_item_rows),
        }
    )
    rates_df = new_item_rates(clicks_df, neighbours=3, block_items=4)
    assert sorted(collect_rows(rates_df)) == [
        (50, 3, 5, 1.0, 3, 1, 1 / 3),
        (51, 0, None, None, 0, 0, 1 / 39),
    ]
