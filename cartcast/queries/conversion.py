"""Conversion metrics by level, brand, category and hour."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.queries.fragments import (
    MIXED_LABEL_RATE,
    NEGATIVE_COUNT,
    ODDS,
    POSITIVE_COUNT,
    CLICKS_WITH_TIME,
    TRAIN_WITH_TIME,
    union_all,
)
from cartcast.reports import conversion, hourly
from cartcast.schema import LEVEL_FIELDS
from cartcast.sources.logs import read_clicks, read_train

RATE_COLUMNS = ("item_price_level", "shop_star_level", "item_brand_id", "shop_id")
ONE_LABEL_ODDS = {
    "item_collected_level": None,
    "user_gender_id": None,
    "item_price_level": 0.0,
}


def _round_half_even_sql(value: str) -> str:
    return f"if(({value}) % 1 = 0.5, 2 * round(({value}) / 2), round({value}))"


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clicks, purchases and conversion rate, overall and by price level, shop star level, brand and shop."""
    return conversion.rates_by_value(read_train(spark, data_dir), RATE_COLUMNS)


_RATE = f"count(*) AS clicks, {POSITIVE_COUNT} AS purchases, avg(is_trade) AS rate"
CONVERSION_RATE_SQL = union_all(
    [
        f"SELECT 'all' AS column_name, NULL::BIGINT AS key_value, {_RATE} FROM train_log",
        *(
            f"SELECT '{name}', {name}, {_RATE} FROM train_log GROUP BY {name}"
            for name in RATE_COLUMNS
        ),
    ]
)


def conversion_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase odds by bookmark level, gender and price level."""
    return conversion.odds_by_value(read_train(spark, data_dir), ONE_LABEL_ODDS)


CONVERSION_ODDS_SQL = union_all(
    f"""SELECT '{name}' AS column_name, {name} AS key_value, {POSITIVE_COUNT} AS pos, {NEGATIVE_COUNT} AS neg,
               coalesce({ODDS}, if('{name}' = 'item_price_level', 0, NULL)) AS odds
        FROM train_log GROUP BY {name}"""
    for name in ONE_LABEL_ODDS
)


def label_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the label counts for each price level and add the ratio of purchases to non-purchases."""
    return conversion.labels_side_by_side(read_train(spark, data_dir))


LABEL_PIVOT_SQL = f"""
SELECT *, {_round_half_even_sql("pos / nullif(neg, 0) * 1000")} / 1000 AS cvr
FROM (SELECT item_price_level, {NEGATIVE_COUNT} AS neg, {POSITIVE_COUNT} AS pos FROM train_log GROUP BY ALL)"""


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find levels with a conversion rate of at least 10%, and recompute it without the top-selling shop."""
    return conversion.find_rate_outliers(read_train(spark, data_dir))


RATE_OUTLIERS_SQL = union_all(
    f"""SELECT '{name}' AS column_name, {name} AS key_value, {_RATE}, top_shop_id,
               avg(is_trade) FILTER (shop_id <> top_shop_id) AS rate_without_shop
        FROM (SELECT *, first_value(shop_id) OVER (PARTITION BY {name} ORDER BY bought DESC, shop_id) AS top_shop_id
              FROM (SELECT *, sum(is_trade) OVER (PARTITION BY {name}, shop_id) AS bought FROM train_log))
        GROUP BY {name}, top_shop_id HAVING 10 * purchases >= clicks"""
    for name in LEVEL_FIELDS
)


def brand_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands by conversion rate."""
    return conversion.rank_brands_by_rate(read_train(spark, data_dir))


_BRANDS = f"""(
    SELECT item_brand_id, count(*) AS clicks, coalesce({MIXED_LABEL_RATE}, 0) AS brand_rate,
           count(DISTINCT shop_id) AS brand_count
    FROM train_log GROUP BY ALL)"""
BRAND_RATE_SQL = f"""
SELECT item_brand_id, clicks, brand_rate,
       row_number() OVER (ORDER BY brand_rate DESC, item_brand_id NULLS LAST) AS position
FROM {_BRANDS}"""


def brand_shop_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands by the number of distinct shops that sell them."""
    return conversion.rank_brands_by_shops(read_train(spark, data_dir))


BRAND_SHOP_COUNT_SQL = f"""
SELECT item_brand_id, brand_count, row_number() OVER (ORDER BY brand_count DESC, item_brand_id NULLS LAST) AS position
FROM {_BRANDS}"""


def brand_rate_by_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean brand conversion rate, grouped by the number of shops that sell the brand."""
    return conversion.rate_by_brand_breadth(read_train(spark, data_dir))


BRAND_RATE_BY_BREADTH_SQL = f"""
SELECT brand_count, count(*) AS brands, avg(brand_rate) AS mean_rate FROM {_BRANDS} GROUP BY ALL"""


def occupation_brand_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate of each (occupation, brand) pair with both purchases and non-purchases."""
    return conversion.brands_by_occupation(read_train(spark, data_dir))


OCCUPATION_BRAND_RATE_SQL = f"""
SELECT user_occupation_id, item_brand_id, count(*) AS clicks, {POSITIVE_COUNT} / count(*) AS occupation_brand_rate
FROM train_log GROUP BY ALL HAVING count(DISTINCT is_trade) = 2"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (occupation, brand) pairs by conversion rate."""
    return conversion.rank_occupation_brands(read_train(spark, data_dir))


SORT_ROWS_SQL = f"""
SELECT *, row_number() OVER (
    ORDER BY occupation_brand_rate DESC, user_occupation_id NULLS LAST, item_brand_id NULLS LAST) AS position
FROM ({OCCUPATION_BRAND_RATE_SQL})"""


def category_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank category paths by purchase count and include their non-purchase counts."""
    return conversion.rank_by_purchases(
        read_train(spark, data_dir), "item_category_list"
    )


CATEGORY_LABEL_COUNTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY pos DESC, item_category_list NULLS LAST) AS position
FROM (SELECT item_category_list, {POSITIVE_COUNT} AS pos, {NEGATIVE_COUNT} AS neg FROM train_log GROUP BY ALL) WHERE pos > 0"""


def day_hour_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate by day and hour for the heat map."""
    return hourly.heat_map(read_train(spark, data_dir))


DAY_HOUR_RATE_SQL = f"""
SELECT *, {_round_half_even_sql("trade_rate * 1000 * 10")} / 10 AS per_mille
FROM (SELECT day, hour, count(*) AS clicks, {POSITIVE_COUNT} / count(*) AS trade_rate FROM {TRAIN_WITH_TIME} GROUP BY ALL)"""


def round_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's purchases per thousand clicks, rounded half-even to one decimal place."""
    return conversion.rates_per_mille(read_train(spark, data_dir), "shop_id")


ROUND_RATE_SQL = f"""
SELECT *, {_round_half_even_sql("trade_rate * 1000 * 10")} / 10 AS per_mille
FROM (SELECT shop_id, count(*) AS clicks, {POSITIVE_COUNT} / count(*) AS trade_rate FROM train_log GROUP BY ALL)"""


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly distribution of clicks for each day, including the test day."""
    return hourly.traffic(read_clicks(spark, data_dir))


HOURLY_TRAFFIC_SQL = f"""
SELECT DISTINCT day, hour, count(*) OVER (PARTITION BY day, hour) AS clicks,
       count(*) OVER (PARTITION BY day) AS day_clicks, clicks / day_clicks AS share
FROM {CLICKS_WITH_TIME}"""


def hourly_label_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases and non-purchases per labelled day and hour, with the natural log of each count."""
    return hourly.label_volume(read_train(spark, data_dir))


HOURLY_LABEL_VOLUME_SQL = f"""
SELECT day, hour, is_trade, count(*) AS clicks, ln(count(*)) AS log_clicks
FROM {TRAIN_WITH_TIME} WHERE day BETWEEN 1 AND 7 GROUP BY ALL"""
