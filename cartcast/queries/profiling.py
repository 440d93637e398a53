"""Profiling queries for the training and test sets: sizes, domains, key overlap and functional dependencies."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.plans.profile import profile
from cartcast.queries.fragments import (
    CLICKS,
    PLANNED_CLICKS,
    TRAIN_TEST_CLICKS,
    is_missing,
    local_time_string_sql,
    union_all,
)
from cartcast.reports import cardinality, splits
from cartcast.schema import FIELDS, SPLITS
from cartcast.sources.logs import Inputs, read_clicks, read_train
from cartcast.sources.scratch import resolve_output_folder

DOMAIN_COLUMNS = (
    "item_price_level",
    "item_brand_id",
    "user_occupation_id",
    "context_page_id",
)
LEVEL_COLUMNS = ("item_price_level", "shop_star_level")
ENTITY_COLUMNS = ("item_id", "item_brand_id", "item_city_id", "shop_id")
DEPENDENCIES = {
    "item_id": ("shop_id", "item_property_list", "item_collected_level"),
    "user_id": ("user_gender_id",),
}


def _unpivot_sql(columns: tuple[str, ...]) -> str:
    return union_all(
        f"SELECT split, '{name}' AS column_name, {name} AS key_value FROM {TRAIN_TEST_CLICKS}"
        for name in columns
    )


def profile_click_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the standard exploratory reports and return an overview of each split's fields."""
    return profile(
        spark, Inputs.in_folder(data_dir), resolve_output_folder(spark, output_dir)
    )


PROFILE_CLICK_LOG_SQL = union_all(
    f"""SELECT '{split}' AS split, '{field}' AS column_name, count(*) AS row_count,
               count(*) - count({field}) AS null_count,
               count(*) FILTER ({field} IS NOT NULL AND {is_missing(field)}) AS sentinel_count,
               count(DISTINCT [{field}]) AS distinct_count, coalesce(max(copies), 0) AS top_count
        FROM (SELECT {field}, count(*) OVER (PARTITION BY {field}) AS copies FROM {split}_log)"""
    for split in SPLITS
    for field in FIELDS
)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count, row share, distinct ID count and time range per split, for the test set and overall."""
    return splits.sizes(read_clicks(spark, data_dir))


SPLIT_SIZES_SQL = union_all(
    f"""SELECT '{scope}' AS scope, count(*) AS row_count,
               count(*) / nullif((SELECT count(*) FROM {CLICKS}), 0) AS share,
               count(DISTINCT instance_id) AS distinct_ids,
               {local_time_string_sql("min(context_timestamp)")} AS first_time, {local_time_string_sql("max(context_timestamp)")} AS last_time
        FROM {CLICKS} WHERE '{scope}' = 'all' OR starts_with(split, '{scope}')"""
    for scope in ("train", "test_a", "test_b", "test", "all")
)


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local time of the first and last click in each split."""
    return splits.time_ranges(read_clicks(spark, data_dir))


TIME_RANGE_SQL = f"""
SELECT split, min({local_time_string_sql()}) AS first_time, max({local_time_string_sql()}) AS last_time FROM {CLICKS} GROUP BY ALL"""


def cardinality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts for fields whose cardinality differs between the training and test sets."""
    return cardinality.differing_cardinalities(
        cardinality.summarise_fields(read_clicks(spark, data_dir))
    )


_CARDINALITIES = union_all(
    f"""SELECT '{field}' AS column_name, count(DISTINCT boxed) AS all_data,
               count(DISTINCT boxed) FILTER (split = 'train') AS train,
               count(DISTINCT boxed) FILTER (split <> 'train') AS test,
               count(DISTINCT boxed) FILTER (split = 'test_a') AS test_a,
               count(DISTINCT boxed) FILTER (split = 'test_b') AS test_b
        FROM (SELECT split, [{field}] AS boxed FROM {CLICKS})""" for field in FIELDS
)
CARDINALITY_REPORT_SQL = f"""
SELECT column_name, all_data, train + test AS train_plus_test, train, test, test_a, test_b
FROM ({_CARDINALITIES}) WHERE NOT (train = test_b AND test_b = test)"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted distinct price levels, brands, occupations and pages in the training and test sets."""
    return splits.list_distinct_values(read_clicks(spark, data_dir), DOMAIN_COLUMNS)


DISTINCT_VALUES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY split, column_name ORDER BY key_value NULLS LAST) AS position
FROM (SELECT DISTINCT * FROM ({_unpivot_sql(DOMAIN_COLUMNS)}))"""


def value_counts_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and test value counts for price level and shop star level."""
    return splits.value_counts(read_clicks(spark, data_dir), LEVEL_COLUMNS)


VALUE_COUNTS_BY_SPLIT_SQL = f"""
SELECT column_name, key_value, (sum(1) FILTER (split = 'train'))::BIGINT AS train_count,
       (sum(1) FILTER (split = 'test'))::BIGINT AS test_count, test_count / train_count AS ratio
FROM ({_unpivot_sql(LEVEL_COLUMNS)}) GROUP BY column_name, key_value"""


def split_count_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test-to-train click ratio for shop star levels present in both sets."""
    shared_levels = splits.value_counts(
        read_clicks(spark, data_dir), ["shop_star_level"]
    ).filter("ratio IS NOT NULL")
    return shared_levels.selectExpr(
        "key_value AS shop_star_level", "train_count", "test_count", "ratio"
    )


SPLIT_COUNT_RATIO_SQL = f"""
SELECT key_value AS shop_star_level, train_count, test_count, ratio FROM ({VALUE_COUNTS_BY_SPLIT_SQL})
WHERE column_name = 'shop_star_level' AND train_count > 0 AND test_count > 0"""


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find click IDs shared by any pair of splits. Splits are expected to be disjoint."""
    return splits.find_overlapping_keys(read_clicks(spark, data_dir))


KEY_OVERLAP_SQL = union_all(
    f"""SELECT '{left}' AS left_split, '{right}' AS right_split, instance_id, left_rows, right_rows
        FROM (SELECT instance_id, count(*) AS left_rows FROM {left}_log GROUP BY 1)
        JOIN (SELECT instance_id, count(*) AS right_rows FROM {right}_log GROUP BY 1) USING (instance_id)"""
    for left, right in (("train", "test_a"), ("train", "test_b"), ("test_a", "test_b"))
)


def unseen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items, brands, cities and shops that appear only in the training set or only in the test set."""
    return splits.find_exclusive_keys(read_clicks(spark, data_dir), ENTITY_COLUMNS)


UNSEEN_KEYS_SQL = f"""
SELECT column_name, key_value, min(split) AS only_in, count(*) AS clicks FROM ({_unpivot_sql(ENTITY_COLUMNS)})
WHERE key_value <> -1 GROUP BY ALL HAVING count(DISTINCT split) = 1"""


def cold_start_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of test clicks whose item, brand, city, shop or user is unseen in training."""
    return splits.cold_start_stats(
        read_clicks(spark, data_dir), (*ENTITY_COLUMNS, "user_id")
    )


COLD_START_SHARE_SQL = union_all(
    f"""SELECT '{name}' AS column_name, count(DISTINCT {name}) AS test_keys,
               count(DISTINCT {name}) FILTER (is_new) AS new_keys, count(*) AS test_clicks,
               count(*) FILTER (is_new) AS new_clicks, avg(is_new::INT) AS new_share
        FROM (SELECT {name}, NOT EXISTS (FROM train_log WHERE {name} = click.{name}) AS is_new
              FROM {CLICKS} AS click WHERE split <> 'train' AND {name} <> -1)
        HAVING test_clicks > 0""" for name in (*ENTITY_COLUMNS, "user_id")
)


def day_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled day's total variation distance from the test day for click hours and repeat clicks."""
    return splits.day_distances(read_clicks(spark, data_dir))


DAY_SIMILARITY_SQL = f"""
WITH measured AS (
    SELECT day, 'hour' AS measure, hour AS value FROM {PLANNED_CLICKS}
    UNION ALL SELECT day, 'depth', count(*) OVER (PARTITION BY day, user_id, shop_id) FROM {PLANNED_CLICKS}),
shares AS (
    SELECT day, measure, value, count(*) / sum(count(*)) OVER (PARTITION BY day, measure) AS share
    FROM measured GROUP BY day, measure, value),
signed AS (
    FROM shares WHERE day < 8
    UNION ALL SELECT days.day, measure, value, -share
    FROM (SELECT DISTINCT day, measure FROM shares WHERE day < 8) AS days
    JOIN (FROM shares WHERE day = 8) USING (measure))
SELECT day, measure, if(EXISTS (FROM shares WHERE day = 8), sum(abs(gap)) / 2, NULL) AS distance
FROM (SELECT day, measure, value, sum(share) AS gap FROM signed GROUP BY ALL) GROUP BY day, measure"""


def functional_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether item ID determines shop and item attributes, and whether user ID determines gender."""
    return cardinality.check_functional_dependencies(
        read_train(spark, data_dir), DEPENDENCIES
    )


FUNCTIONAL_DEPENDENCY_SQL = union_all(
    f"""SELECT '{key}' AS determinant, '{dependent}' AS dependent, count(*) AS key_count,
               count(*) FILTER (n > 1) AS violating_keys, violating_keys = 0 AS holds
        FROM (SELECT {key}, count(DISTINCT [{dependent}]) AS n FROM train_log GROUP BY 1)"""
    for key, dependents in DEPENDENCIES.items()
    for dependent in dependents
)
