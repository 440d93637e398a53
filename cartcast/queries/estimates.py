"""Fast approximate queries with known error: sampling, sketches and confidence intervals."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators.selection import sample
from cartcast.reports import hourly, missing, sketches
from cartcast.sources.logs import read_clicks, read_train

SAMPLE_SHARE = 0.05
KEY_COLUMNS = ("item_id", "item_brand_id", "item_city_id", "shop_id", "user_id")


def sample_rows(
    spark: SparkSession, data_dir: str, share: float = SAMPLE_SHARE, seed: int = 0
) -> DataFrame:
    """Draw a reproducible uniform sample of the training log."""
    return sample(read_train(spark, data_dir), share, seed)


def sample_missing_profile(
    spark: SparkSession, data_dir: str, share: float = SAMPLE_SHARE, seed: int = 0
) -> DataFrame:
    """Estimate each field's missing-value rate from a sample."""
    return missing.estimate_missing_rates(read_train(spark, data_dir), share, seed)


def group_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's mean daily conversion rate with a 95% bootstrap confidence interval."""
    return hourly.mean_rates(read_train(spark, data_dir))


def approx_cardinality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every field in every split."""
    return sketches.estimate_distinct_counts(read_clicks(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the level and rating fields in the training and test logs."""
    return sketches.estimate_quartiles(read_clicks(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent items, brands, cities, shops and users in the training log."""
    return sketches.estimate_frequent_keys(read_train(spark, data_dir), KEY_COLUMNS)
