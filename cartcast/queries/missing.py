"""Queries for profiling, filtering and imputing missing values."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.functions.missing import all_present, null_to_unknown, unknown_to_null
from cartcast.model.gender import PROFILE_FIELDS, fill_gender
from cartcast.queries.fragments import (
    CLICKS,
    DAY,
    MISSING_COUNT,
    POSITIVE_COUNT,
    TRAIN_TEST_CLICKS,
    is_missing,
    union_all,
)
from cartcast.reports import missing
from cartcast.schema import FIELDS, LABEL, NUMERIC_FIELDS
from cartcast.sources.logs import read_clicks, read_train

_CELLS = union_all(
    f"SELECT split, is_trade, '{field}' AS column_name, {is_missing(field)} AS lacks FROM {CLICKS}"
    for field in FIELDS
)


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the -1 sentinel with null in the numeric columns of all splits."""
    return unknown_to_null(read_clicks(spark, data_dir))


SENTINEL_TO_NULL_SQL = f"""
SELECT * REPLACE ({", ".join(f"nullif({field}, -1) AS {field}" for field in NUMERIC_FIELDS)}) FROM {CLICKS}"""


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null fields with the -1 sentinel in all splits. The label is never filled."""
    return null_to_unknown(read_clicks(spark, data_dir))


FILL_MISSING_SQL = f"""
SELECT * REPLACE ({", ".join(f"coalesce({field}, '-1') AS {field}" for field in FIELDS)}) FROM {CLICKS}"""


def filter_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the training set to clicks with a known user age, star level and occupation."""
    return read_train(spark, data_dir).filter(all_present(PROFILE_FIELDS))


FILTER_MISSING_SQL = "FROM train_log WHERE -1 NOT IN (user_star_level, user_age_level, user_occupation_id)"


def rows_missing_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training rows that are missing all user profile fields or all three shop scores."""
    missing_rows = missing.find_missing_field_groups(read_train(spark, data_dir))
    return missing_rows.select(
        "row_seq", "column_group", "item_id", "shop_id", "user_id", LABEL
    )


ROWS_MISSING_ALL_SQL = union_all(
    f"""SELECT row_seq, '{group}' AS column_group, item_id, shop_id, user_id, is_trade
        FROM train_log WHERE {" AND ".join(map(is_missing, fields))}"""
    for group, fields in missing.FIELD_GROUPS.items()
)


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare missing values per field between the training and test sets."""
    return missing.by_field(read_clicks(spark, data_dir))


MISSING_BY_COLUMN_SQL = f"""
SELECT column_name,
       count(*) FILTER (split = 'train' AND lacks) AS train_missing,
       count(*) FILTER (split = 'train' AND NOT lacks) AS train_present,
       avg(lacks::INT) FILTER (split = 'train') AS train_share,
       count(*) FILTER (split <> 'train' AND lacks) AS test_missing,
       count(*) FILTER (split <> 'train' AND NOT lacks) AS test_present,
       avg(lacks::INT) FILTER (split <> 'train') AS test_share,
       train_missing / nullif(test_missing, 0) AS ratio
FROM ({_CELLS}) GROUP BY column_name"""


def missing_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and fraction of missing values per field in each of the three splits."""
    return missing.shares(read_clicks(spark, data_dir), by=["split"])


MISSING_BY_SPLIT_SQL = f"""
SELECT split, column_name, count(*) AS row_count, count(*) FILTER (lacks) AS missing_count,
       avg(lacks::INT) AS missing_share
FROM ({_CELLS}) GROUP BY ALL"""


def missing_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each row's missing fields, ranking rows within each split by descending missing count."""
    return missing.missing_fields_by_row(read_clicks(spark, data_dir))


_NAMES = ", ".join(f"if({is_missing(field)}, '{field}', NULL)" for field in FIELDS)
MISSING_PER_ROW_SQL = f"""
SELECT split, row_seq, {MISSING_COUNT} AS missing_count, concat_ws(',', {_NAMES}) AS missing_columns,
       row_number() OVER (PARTITION BY split ORDER BY missing_count DESC, row_seq) AS position
FROM {CLICKS}"""


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing-value patterns and their conversion rates, to help tune the sparse-row filter."""
    return missing.patterns(read_train(spark, data_dir))


MISSING_PATTERNS_SQL = f"""
SELECT concat_ws(',', {_NAMES}) AS missing_columns, count(*) AS clicks, {POSITIVE_COUNT} AS purchases, avg(is_trade) AS rate
FROM train_log GROUP BY ALL"""


def missing_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete rows by number of missing fields, with and without rows missing only gender."""
    return missing.missing_count_distribution(read_clicks(spark, data_dir))


MISSING_COUNT_HISTOGRAM_SQL = f"""
SELECT split, missing_count, count(*) AS row_count,
       count(*) FILTER (NOT (missing_count = 1 AND {is_missing("user_gender_id")})) AS adjusted_count
FROM (SELECT *, {MISSING_COUNT} AS missing_count FROM {TRAIN_TEST_CLICKS}) WHERE missing_count > 0 GROUP BY ALL"""


def missing_vs_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion rates when each field is missing and when it is present."""
    return missing.against_label(read_train(spark, data_dir))


MISSING_VS_LABEL_SQL = f"""
SELECT column_name,
       count(*) FILTER (lacks) AS missing_rows,
       count(*) FILTER (lacks AND is_trade = 1) AS missing_purchases,
       avg(is_trade) FILTER (lacks) AS missing_rate,
       count(*) FILTER (NOT lacks) AS present_rows,
       count(*) FILTER (NOT lacks AND is_trade = 1) AS present_purchases,
       avg(is_trade) FILTER (NOT lacks) AS present_rate
FROM ({_CELLS}) WHERE split = 'train' GROUP BY ALL"""


def impute_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing gender from the user's age, star level and occupation."""
    imputed = fill_gender(read_train(spark, data_dir))
    return imputed.select(
        "row_seq", "day", "known_gender", "predicted_gender", "filled_gender"
    )


IMPUTE_GENDER_SQL = f"""
WITH profiled AS (
    SELECT row_seq, {DAY} AS day, nullif(user_gender_id, -1) AS known_gender,
           [user_age_level, user_star_level, user_occupation_id] AS profile
    FROM ({FILTER_MISSING_SQL})),
fitted AS (FROM profiled WHERE day BETWEEN 1 AND 6 AND known_gender IS NOT NULL),
commonest AS (
    SELECT profile, known_gender AS gender FROM fitted GROUP BY profile, known_gender
    QUALIFY row_number() OVER (PARTITION BY profile ORDER BY count(*) DESC, known_gender) = 1)
SELECT *, coalesce(known_gender, predicted_gender) AS filled_gender
FROM (SELECT row_seq, day, known_gender,
             coalesce(gender, (SELECT known_gender FROM fitted GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1))
                 AS predicted_gender
      FROM profiled LEFT JOIN commonest USING (profile))"""
