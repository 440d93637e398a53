"""Queries for count features, encodings, the feature table and the model's feature matrix."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.days import ROLES, DEFAULT_DAY_SPLIT, DaySplit, assign_roles
from cartcast.features import counts
from cartcast.features.table import (
    CATEGORICAL,
    CONTINUOUS,
    FEATURES,
    IDENTITY,
    STANDARD_FEATURES,
    TIME_PARTS,
    FeaturePlan,
    feature_table,
)
from cartcast.functions.clock import DEFAULT_CALENDAR
from cartcast.operators.correlation import compute_correlations
from cartcast.operators.encoding import min_max_scale, scale_within
from cartcast.operators.tfidf import tfidf
from cartcast.plans import prepare
from cartcast.queries.cleaning import CLEAN_CLICKS_SQL
from cartcast.queries.columns import LIST_COLUMNS, MINUTE, STAR_BUCKET, WEEKDAY
from cartcast.queries.fragments import (
    CLICKS,
    PLANNED_CLICKS,
    THRESHOLD,
    CLICKS_WITH_TIME,
    TRAIN_WITH_TIME,
    correlations_sql,
    local_time_string_sql,
    union_all,
)
from cartcast.queries.stat_maps import CYCLE_LOOKUPS
from cartcast.schema import FIELDS, LABEL
from cartcast.sources.logs import read_clicks, read_table, read_train
from cartcast.sources.scratch import resolve_output_folder

RAW_CATEGORICAL = tuple(name for name in CATEGORICAL if name in FIELDS)
RAW_CONTINUOUS = tuple(name for name in CONTINUOUS if name in FIELDS)

_ROLE = "CASE day WHEN 8 THEN 'test' WHEN 7 THEN 'validation' ELSE 'train' END AS role"
_DEPTH = "count(*) OVER (PARTITION BY day, user_id, shop_id)"
_DAILY_COUNTS = """
    count(*) OVER (PARTITION BY day, user_id) AS user_count, count(*) OVER (PARTITION BY day, item_id) AS item_count"""
_GATED_DEPTH = f"""
    {THRESHOLD} AS effe_th, if(depth > effe_th, depth, 0) AS user_shop_count,
    if(depth > effe_th, ln(count(*) OVER (PARTITION BY day, depth)), 0) AS user_shop_count_count"""


def _read_train_with_day(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_train(spark, data_dir).select(
        "row_seq", DEFAULT_CALENDAR.day(), *columns
    )


def _min_max_scale_sql(columns: tuple[str, ...], window: str) -> str:
    return ", ".join(
        f"""if(max({name}) {window} = min({name}) {window}, 0 * {name},
               ({name}::DOUBLE - min({name}) {window}) / (max({name}::DOUBLE) {window} - min({name}) {window})) AS {name}"""
        for name in columns
    )


def split_by_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: DaySplit = DEFAULT_DAY_SPLIT,
) -> DataFrame:
    """Write the clicks partitioned by day, with their local time and role (train, validation or test)."""
    clicks = prepare.write_clicks_by_day(
        read_clicks(spark, data_dir), resolve_output_folder(spark, output_dir), days
    )
    return clicks.select("split", "row_seq", "instance_id", "role", *TIME_PARTS, "dow")


SPLIT_BY_DAY_SQL = f"""
SELECT split, row_seq, instance_id, {_ROLE}, {local_time_string_sql()} AS time_, day, hour, {MINUTE}, {WEEKDAY}
FROM {PLANNED_CLICKS}"""


def daily_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the daily user and item click counts and the user's total click count to each click."""
    return counts.with_counts(
        _read_train_with_day(spark, data_dir, "user_id", "item_id"),
        counts.DAILY_COUNTS | counts.USER_TOTAL_COUNTS,
    )


DAILY_CLICK_COUNTS_SQL = f"""
SELECT row_seq, day, user_id, item_id, {_DAILY_COUNTS}, count(*) OVER (PARTITION BY user_id) AS user_total_count
FROM {TRAIN_WITH_TIME}"""


def user_daily_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's daily click count to each click."""
    return counts.with_counts(
        _read_train_with_day(spark, data_dir, "user_id"), counts.USER_DAILY_COUNTS
    )


USER_DAILY_COUNT_SQL = (
    f"SELECT row_seq, day, user_id, user_count FROM ({DAILY_CLICK_COUNTS_SQL})"
)


def item_daily_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the item's daily click count to each click."""
    return counts.with_counts(
        _read_train_with_day(spark, data_dir, "item_id"), counts.ITEM_DAILY_COUNTS
    )


ITEM_DAILY_COUNT_SQL = (
    f"SELECT row_seq, day, item_id, item_count FROM ({DAILY_CLICK_COUNTS_SQL})"
)


def user_total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's total click count across the training log to each click."""
    return counts.with_counts(
        read_train(spark, data_dir).select("row_seq", "user_id"),
        counts.USER_TOTAL_COUNTS,
    )


USER_TOTAL_COUNT_SQL = (
    f"SELECT row_seq, user_id, user_total_count FROM ({DAILY_CLICK_COUNTS_SQL})"
)


def user_shop_daily_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``depth``, the daily user-shop click count, to each click without applying a threshold."""
    return counts.with_counts(
        _read_train_with_day(spark, data_dir, "user_id", "shop_id"),
        {"depth": counts.SHOP_VISIT_KEYS},
    )


USER_SHOP_DAILY_COUNT_SQL = (
    f"SELECT row_seq, day, user_id, shop_id, {_DEPTH} AS depth FROM {TRAIN_WITH_TIME}"
)


def log_count_of_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the daily user-shop click count and its log frequency among that day's clicks, with no threshold."""
    zero_thresholds = counts.RepeatClickThresholds(
        usual_threshold=0, strict_threshold=0
    )
    repeat_counts = counts.with_repeat_depth(
        _read_train_with_day(spark, data_dir, "user_id", "shop_id"), zero_thresholds
    )
    return repeat_counts.select(
        "row_seq", "day", "user_shop_count", "user_shop_count_count"
    )


LOG_COUNT_OF_COUNTS_SQL = f"""
SELECT row_seq, day, depth AS user_shop_count, ln(count(*) OVER (PARTITION BY day, depth)) AS user_shop_count_count
FROM ({USER_SHOP_DAILY_COUNT_SQL})"""


def gate_repeat_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the daily user-shop click count and its log frequency, both 0 unless the count exceeds the threshold."""
    return counts.with_repeat_depth(
        _read_train_with_day(spark, data_dir, "user_id", "shop_id")
    ).drop("user_id", "shop_id")


GATE_REPEAT_CLICKS_SQL = (
    f"SELECT row_seq, day, {_GATED_DEPTH} FROM ({USER_SHOP_DAILY_COUNT_SQL})"
)


def label_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a label-encoding vocabulary for the raw categorical columns, shared by the training and test logs."""
    vocabulary = prepare.store_vocabulary(
        read_clicks(spark, data_dir),
        RAW_CATEGORICAL,
        resolve_output_folder(spark, output_dir),
    )
    return vocabulary.drop("uses")


LABEL_ENCODE_SQL = union_all(
    f"""SELECT '{name}' AS column_name, value_text, row_number() OVER (ORDER BY value_text) - 1 AS code
        FROM (SELECT DISTINCT coalesce({name}::VARCHAR, 'nan') AS value_text FROM {CLICKS})"""
    for name in RAW_CATEGORICAL
)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the raw continuous columns to [0, 1] within each role."""
    clicks = assign_roles(read_clicks(spark, data_dir)).select(
        "split", "row_seq", "role", *RAW_CONTINUOUS
    )
    return scale_within(clicks, RAW_CONTINUOUS, "role", ROLES)


MINMAX_SCALE_SQL = f"""
SELECT split, row_seq, role, {_min_max_scale_sql(RAW_CONTINUOUS, "OVER (PARTITION BY role)")}
FROM (SELECT *, {_ROLE} FROM {PLANNED_CLICKS})"""


def scale_by_train_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the raw continuous columns using the training days' range, so all splits share one scale."""
    train_clicks = read_train(spark, data_dir).filter(
        DEFAULT_CALENDAR.on_days(DEFAULT_DAY_SPLIT.fitted)
    )
    return min_max_scale(
        read_clicks(spark, data_dir).select("split", "row_seq", *RAW_CONTINUOUS),
        RAW_CONTINUOUS,
        train_clicks,
    )


SCALE_BY_TRAIN_RANGE_SQL = f"""
SELECT split, row_seq, {_min_max_scale_sql(RAW_CONTINUOUS, "FILTER (split = 'train' AND day BETWEEN 1 AND 6) OVER ()")}
FROM {CLICKS_WITH_TIME}"""


def property_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sparse TF-IDF features from each labelled click's item properties."""
    return tfidf(read_train(spark, data_dir), "item_property_list")


PROPERTY_TFIDF_SQL = r"""
SELECT row_seq, token, term_count, raw / sqrt(sum(raw * raw) OVER (PARTITION BY row_seq)) AS weight
FROM (SELECT *, term_count * (ln((1 + (SELECT count(*) FROM train_log)) / (1 + count(*) OVER (PARTITION BY token))) + 1)
                AS raw
      FROM (SELECT row_seq, token, count(*)::INT AS term_count
            FROM (SELECT row_seq, unnest(regexp_extract_all(lower(item_property_list), '[\pL\pN_]{2,}')) AS token
                  FROM train_log)
            GROUP BY ALL))"""


def build_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plan: FeaturePlan = STANDARD_FEATURES,
) -> DataFrame:
    """Write the feature table for the training, validation and test clicks."""
    blocked_shops = read_table(spark, data_dir, "blocked_shops")
    return prepare.store_features(
        read_clicks(spark, data_dir),
        blocked_shops,
        resolve_output_folder(spark, output_dir),
        plan,
    )


BUILD_FEATURES_SQL = f"""
WITH kept AS (
    SELECT *, {_DEPTH} AS depth FROM {PLANNED_CLICKS}
    WHERE split <> 'train' OR row_seq IN (SELECT row_seq FROM ({CLEAN_CLICKS_SQL})))
SELECT {", ".join((*IDENTITY, *TIME_PARTS, *FEATURES))}
FROM (SELECT *, {_ROLE}, {local_time_string_sql()} AS time_, {MINUTE}, {WEEKDAY}, {LIST_COLUMNS}, {STAR_BUCKET}, {CYCLE_LOOKUPS}
      FROM (SELECT *, {_DAILY_COUNTS}, {_GATED_DEPTH} FROM kept) AS click)
WHERE shop_review_positive_rate IS NOT NULL"""


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the 34 features for the training days, before encoding and scaling."""
    clicks = read_clicks(spark, data_dir, ("train",))
    blocked_shops = read_table(spark, data_dir, "blocked_shops")
    return (
        feature_table(clicks, blocked_shops)
        .filter("role = 'train'")
        .selectExpr("row_seq", LABEL, *FEATURES)
    )


SELECT_FEATURES_SQL = f"""
SELECT row_seq, is_trade, {", ".join(FEATURES)} FROM ({BUILD_FEATURES_SQL}) WHERE role = 'train'"""


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the label and the continuous features on the training days."""
    return compute_correlations(select_features(spark, data_dir), (LABEL, *CONTINUOUS))


FEATURE_CORRELATION_SQL = correlations_sql(
    f"({SELECT_FEATURES_SQL})", (LABEL, *CONTINUOUS)
)


def assemble_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plan: FeaturePlan = STANDARD_FEATURES,
) -> DataFrame:
    """Write the feature matrix: 15 label-encoded categorical features and 19 continuous ones scaled to [0, 1]."""
    blocked_shops = read_table(spark, data_dir, "blocked_shops")
    return prepare.store_matrix(
        read_clicks(spark, data_dir),
        blocked_shops,
        resolve_output_folder(spark, output_dir),
        plan,
    )


_CODES = [
    f"dense_rank() OVER (ORDER BY coalesce({name}::VARCHAR, 'nan')) - 1 AS {name}"
    for name in CATEGORICAL
]
ASSEMBLE_FEATURES_SQL = f"""
SELECT {", ".join((*IDENTITY, *_CODES))}, {_min_max_scale_sql(CONTINUOUS, "OVER (PARTITION BY role)")}
FROM ({BUILD_FEATURES_SQL})"""
