"""Conversion reports by level, brand, category and duplicate id.

These reports treat -1 and null as separate groups.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions import rates
from cartcast.functions.buckets import user_bucket
from cartcast.operators.duplicates import find_duplicates
from cartcast.operators.ranking import with_row_number
from cartcast.schema import LABEL, LEVEL_FIELDS


def counts_by(log: DataFrame, *keys: str | Column) -> DataFrame:
    """Count clicks and purchases grouped by ``keys``."""
    return log.groupBy(*keys).agg(*rates.label_counts())


def counts_by_value(log: DataFrame, columns: Sequence[str], *keys: str) -> DataFrame:
    """Unpivot ``columns`` and count clicks and purchases per column_name, key_value and ``keys`` in one scan."""
    unpivoted = log.unpivot([*keys, LABEL], list(columns), "column_name", "key_value")
    return counts_by(unpivoted, "column_name", "key_value", *keys)


def rates_by_value(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the conversion rate per value of ``columns``, plus the overall rate under column_name ``all``."""
    counts = counts_by_value(
        log.withColumn("all", F.expr("int(NULL)")), [*columns, "all"]
    )
    if log.isEmpty():
        counts = counts.unionByName(
            counts_by(log).withColumn("column_name", F.lit("all")),
            allowMissingColumns=True,
        )
    return counts.withColumn("rate", rates.conversion_rate())


def rates_by_bucket(log: DataFrame, column: str) -> DataFrame:
    """Return the conversion rate and assigned bucket for each code in a user column."""
    return counts_by(log, column, user_bucket(column)).withColumn(
        "rate", rates.conversion_rate()
    )


def rates_per_mille(log: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute clicks, trade_rate and the per-mille rate (rounded to one decimal place) by ``keys``."""
    per_mille = rates.round_half_even(rates.conversion_rate() * 1000, 1)
    return (
        counts_by(log, *keys)
        .withColumns({"trade_rate": rates.conversion_rate(), "per_mille": per_mille})
        .drop("purchases")
    )


def odds_by_value(
    log: DataFrame, fallback_odds: Mapping[str, float | None]
) -> DataFrame:
    """Compute the purchase odds per column value.

    ``fallback_odds`` maps each column to the odds to use for its single-label groups.
    """
    odds = [
        F.when(F.col("column_name") == name, rates.odds(fallback))
        for name, fallback in fallback_odds.items()
    ]
    counts = counts_by_value(log, list(fallback_odds))
    return counts.select(
        "column_name",
        "key_value",
        _positive_count(),
        _negative_count(),
        F.coalesce(*odds).alias("odds"),
    )


def labels_side_by_side(log: DataFrame, key: str = "item_price_level") -> DataFrame:
    """Count negative and positive labels per ``key``, with ``cvr`` as pos / neg rounded to three decimal places."""
    ratio = rates.round_half_even(F.try_divide(_positive_count(), _negative_count()), 3)
    return counts_by(log, key).select(
        key, _negative_count(), _positive_count(), ratio.alias("cvr")
    )


def brand_rates(log: DataFrame) -> DataFrame:
    """Compute clicks and ``brand_rate`` per brand. The rate is 0 for single-label brands."""
    rate = rates.mixed_rate(one_label=0.0).alias("brand_rate")
    return counts_by(log, "item_brand_id").select("item_brand_id", "clicks", rate)


def rank_brands_by_rate(log: DataFrame) -> DataFrame:
    """Rank the output of ``brand_rates`` by descending rate."""
    return with_row_number(
        brand_rates(log), [F.desc("brand_rate"), F.asc_nulls_last("item_brand_id")]
    )


def rank_brands_by_shops(log: DataFrame) -> DataFrame:
    """Rank brands by descending ``brand_count``, the number of shops that sell the brand."""
    brands = _count_shops_per_brand(log).select("item_brand_id", "brand_count")
    return with_row_number(
        brands, [F.desc("brand_count"), F.asc_nulls_last("item_brand_id")]
    )


def rate_by_brand_breadth(log: DataFrame) -> DataFrame:
    """Group brands by shop count and return the number of brands and mean brand_rate per group."""
    mean_rate = F.avg(rates.mixed_rate(one_label=0.0)).alias("mean_rate")
    return (
        _count_shops_per_brand(log)
        .groupBy("brand_count")
        .agg(F.count("*").alias("brands"), mean_rate)
    )


def brands_by_occupation(log: DataFrame) -> DataFrame:
    """Compute the conversion rate for each occupation-brand pair that has clicks with both labels."""
    counts = counts_by(log, "user_occupation_id", "item_brand_id").filter(
        rates.has_both_labels()
    )
    return counts.withColumn("occupation_brand_rate", rates.conversion_rate()).drop(
        "purchases"
    )


def rank_occupation_brands(log: DataFrame) -> DataFrame:
    """Rank the output of ``brands_by_occupation`` by descending rate."""
    tiebreakers = [
        F.asc_nulls_last("user_occupation_id"),
        F.asc_nulls_last("item_brand_id"),
    ]
    return with_row_number(
        brands_by_occupation(log), [F.desc("occupation_brand_rate"), *tiebreakers]
    )


def rank_by_purchases(log: DataFrame, key: str) -> DataFrame:
    """Return label counts for each ``key`` with at least one purchase, ranked by descending purchases."""
    counts = (
        counts_by(log, key)
        .filter("purchases > 0")
        .select(key, _positive_count(), _negative_count())
    )
    return with_row_number(counts, [F.desc("pos"), F.asc_nulls_last(key)])


def find_rate_outliers(
    log: DataFrame,
    columns: Sequence[str] = LEVEL_FIELDS,
    max_clicks_per_purchase: int = 10,
) -> DataFrame:
    """Find column values with a conversion rate of at least ``1 / max_clicks_per_purchase``.

    Also report each value's rate excluding the shop with the most purchases.
    """
    value_stats = (
        counts_by_value(log, columns, "shop_id")
        .groupBy("column_name", "key_value")
        .agg(
            *rates.summed_counts(),
            F.expr("min(struct(-purchases, shop_id, clicks, purchases)) AS top"),
        )
    )
    return value_stats.filter(
        f"{max_clicks_per_purchase} * purchases >= clicks"
    ).select(
        "column_name",
        "key_value",
        "clicks",
        "purchases",
        rates.conversion_rate().alias("rate"),
        F.expr("top.shop_id AS top_shop_id"),
        F.expr(
            "try_divide(purchases - top.purchases, clicks - top.clicks) AS rate_without_shop"
        ),
    )


def audit_duplicates(log: DataFrame) -> DataFrame:
    """Summarize clicks with duplicate ids in one row, alongside the overall row count and conversion rate."""
    distinct_columns = {
        "dup_ids": "instance_id",
        "dup_shops": "shop_id",
        "dup_users": "user_id",
        "dup_items": "item_id",
    }
    duplicate_stats = find_duplicates(log).selectExpr(
        "count(*) AS dup_rows",
        *(
            f"count(DISTINCT {column}) AS {name}"
            for name, column in distinct_columns.items()
        ),
        f"avg({LABEL}) AS dup_rate",
    )
    overall_stats = log.selectExpr(
        f"struct(count(*) AS all_rows, avg({LABEL}) AS all_rate)"
    )
    return duplicate_stats.withColumn("whole", overall_stats.scalar()).select(
        *duplicate_stats.columns, "whole.*"
    )


def _count_shops_per_brand(log: DataFrame) -> DataFrame:
    brand_shop_counts = counts_by(log, "item_brand_id", "shop_id")
    return brand_shop_counts.groupBy("item_brand_id").agg(
        F.count("*").alias("brand_count"), *rates.summed_counts()
    )


def _positive_count() -> Column:
    return F.expr("purchases AS pos")


def _negative_count() -> Column:
    return F.expr("clicks - purchases AS neg")
