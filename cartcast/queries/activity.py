"""Queries on repeat clicks by user, item and shop."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartcast.queries.fragments import (
    DAY,
    POSITIVE_COUNT,
    TRAIN_TEST_CLICKS,
    TRAIN_WITH_TIME,
    local_time_string_sql,
    union_all,
)
from cartcast.reports import activity
from cartcast.schema import LABEL
from cartcast.sources.logs import read_clicks, read_table, read_train


def group_count(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("item_brand_id", LABEL)
) -> DataFrame:
    """Count the labelled clicks grouped by ``keys`` (brand and label by default)."""
    return activity.count_clicks_by(read_train(spark, data_dir), *keys)


GROUP_COUNT_SQL = (
    "SELECT item_brand_id, is_trade, count(*) AS clicks FROM train_log GROUP BY ALL"
)


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's click count and its natural log, which makes long-tailed counts easier to compare."""
    return activity.count_clicks_by(read_train(spark, data_dir), "item_id").selectExpr(
        "*", "ln(clicks) AS log_clicks"
    )


LOG_TRANSFORM_SQL = "SELECT item_id, count(*) AS clicks, ln(count(*)) AS log_clicks FROM train_log GROUP BY ALL"


def user_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each user clicked each item."""
    return activity.count_clicks_by(
        read_train(spark, data_dir), "user_id", "item_id", name="user_item_count"
    )


USER_ITEM_COUNT_SQL = (
    "SELECT user_id, item_id, count(*) AS user_item_count FROM train_log GROUP BY ALL"
)


def repeat_click_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of clicks and purchases by user-item repeat count."""
    train = read_train(spark, data_dir)
    test_b = read_table(spark, data_dir, "test_b_log")
    return activity.item_repeat_distribution(
        {"train": train, "test_b": test_b, "purchases": train.filter(f"{LABEL} = 1")}
    )


REPEAT_CLICK_DISTRIBUTION_SQL = union_all(
    f"""SELECT '{scope}' AS scope, user_item_count, count(*) AS row_count
        FROM (SELECT count(*) OVER (PARTITION BY user_id, item_id) AS user_item_count FROM {source})
        GROUP BY user_item_count"""
    for scope, source in (
        ("train", "train_log"),
        ("test_b", "test_b_log"),
        ("purchases", "train_log WHERE is_trade = 1"),
    )
)


def user_shop_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click with the size of its (user, shop, label) group and the number of groups of that size."""
    return activity.with_label_group_sizes(
        read_train(spark, data_dir).select("row_seq", "user_id", "shop_id", LABEL)
    )


_LABEL_GROUPS = f"""(
    SELECT *, count(*) OVER (PARTITION BY user_shop_trade_count) // user_shop_trade_count AS user_shop_trade_count_count
    FROM (SELECT day, row_seq, user_id, shop_id, is_trade,
                 count(*) OVER (PARTITION BY user_id, shop_id, is_trade) AS user_shop_trade_count
          FROM {TRAIN_WITH_TIME}))"""
USER_SHOP_LABEL_COUNTS_SQL = f"SELECT * EXCLUDE (day) FROM {_LABEL_GROUPS}"


def daily_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user-shop click depths per day, for purchases and non-purchases."""
    return activity.label_group_sizes_by_day(read_train(spark, data_dir))


DAILY_CLICK_DEPTH_SQL = f"""
SELECT DISTINCT day, user_shop_trade_count, is_trade, user_shop_trade_count_count
FROM {_LABEL_GROUPS} WHERE day BETWEEN 1 AND 7"""


def user_activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of users by click count for each day."""
    return activity.users_by_daily_clicks(read_clicks(spark, data_dir))


USER_ACTIVITY_DISTRIBUTION_SQL = f"""
SELECT DISTINCT split, day, user_count, count(*) OVER (PARTITION BY split, day, user_count) AS users,
       count(*) FILTER (user_count > 1) OVER (PARTITION BY split, day) AS repeat_users
FROM (SELECT split, {DAY} AS day, user_id, count(*) AS user_count FROM {TRAIN_TEST_CLICKS} GROUP BY ALL)"""


def heavy_user_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily conversion rate of heavy users (over 14 total clicks) with the overall rate."""
    return activity.heavy_user_rates(read_train(spark, data_dir))


HEAVY_USER_CONVERSION_SQL = f"""
SELECT day, count(*) AS clicks, {POSITIVE_COUNT} AS purchases, avg(is_trade) AS rate, count(*) FILTER (heavy) AS heavy_clicks,
       count(*) FILTER (heavy AND is_trade = 1) AS heavy_purchases, avg(is_trade) FILTER (heavy) AS heavy_rate
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) > 14 AS heavy FROM {TRAIN_WITH_TIME}) GROUP BY day"""


def repeat_click_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate by user-shop click depth over one-day, two-day and all-time windows."""
    return activity.rate_by_shop_depth(read_train(spark, data_dir))


REPEAT_CLICK_CONVERSION_SQL = union_all(
    f"""SELECT '{span}' AS span, depth, count(*) AS clicks, {POSITIVE_COUNT} AS purchases, avg(is_trade) AS rate
        FROM (SELECT is_trade, count(*) OVER (PARTITION BY user_id, shop_id {frame}) AS depth FROM {TRAIN_WITH_TIME})
        GROUP BY depth"""
    for span, frame in (
        ("day", ", day"),
        ("two_days", "ORDER BY day RANGE 1 PRECEDING"),
        ("all", ""),
    )
)


def sort_click_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add global row numbers to the labelled log, ordered by shop, user and time, to show each user's click sequence."""
    return activity.order_click_sequences(read_train(spark, data_dir))


SORT_CLICK_TRAILS_SQL = f"""
SELECT row_number() OVER (ORDER BY shop_id, user_id, context_timestamp, row_seq) AS position,
       row_seq, shop_id, user_id, item_id, {local_time_string_sql()} AS time_, is_trade
FROM train_log"""
