"""Row-level features of labelled clicks: time parts, list features and buckets."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.features import table
from cartcast.functions import lists
from cartcast.functions.buckets import USER_BUCKETS, user_bucket
from cartcast.functions.clock import DEFAULT_CALENDAR, LogCalendar
from cartcast.queries.fragments import (
    DAY,
    HOUR,
    POSITIVE_COUNT,
    local_timestamp_sql,
    local_time_string_sql,
)
from cartcast.reports.conversion import rates_by_bucket
from cartcast.schema import TEXT_FIELDS
from cartcast.sources.logs import read_train

LEADING_TOKENS = range(3)
TOKEN_LISTS = {"category": "item_category_list", "property": "item_property_list"}


def _length(column: str) -> str:
    return f"len(string_split(coalesce({column}, ''), ';'))::INT"


def _token_sql(column: str, index: int) -> str:
    return f"coalesce(string_split({column}, ';')[{index + 1}], ' ')"


def _pair_key_sql(index: int) -> str:
    return f"split_part({_token_sql('predict_category_property', index)}, ':', 1) AS predict_category_{index}"


def epoch_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each click's epoch timestamp as local time and as UTC."""
    utc_time = LogCalendar(utc_offset_seconds=0).local_time(name="utc_time")
    return read_train(spark, data_dir).select(
        "row_seq", DEFAULT_CALENDAR.local_time(), utc_time
    )


EPOCH_TO_TIME_SQL = f"""
SELECT row_seq, {local_time_string_sql()} AS time_, {local_time_string_sql("context_timestamp - 28800")} AS utc_time FROM train_log"""


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each click's day number, local hour and minute."""
    return read_train(spark, data_dir).select(
        "row_seq",
        DEFAULT_CALENDAR.day(),
        DEFAULT_CALENDAR.hour(),
        DEFAULT_CALENDAR.minute(),
    )


MINUTE = f"minute({local_timestamp_sql()})::INT AS min"
TIME_PARTS_SQL = (
    f"SELECT row_seq, {DAY} AS day, {HOUR} AS hour, {MINUTE} FROM train_log"
)


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each click's day of week, numbered from Tuesday (1) to Monday (7)."""
    return read_train(spark, data_dir).select("row_seq", DEFAULT_CALENDAR.weekday())


WEEKDAY = f"list_position(['Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun', 'Mon'], strftime({local_timestamp_sql()}, '%a')) AS dow"
DAY_OF_WEEK_SQL = f"SELECT row_seq, {WEEKDAY} FROM train_log"


def list_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lengths and leading tokens that the model uses from the three list columns."""
    return read_train(spark, data_dir).select("row_seq", *table.list_features())


LIST_COLUMNS = f"""
    {_length("item_category_list")} AS len_item_category, {_length("item_property_list")} AS len_item_property,
    {_length("predict_category_property")} AS len_predict_category_property,
    {_token_sql("item_category_list", 1)} AS category_1, {_token_sql("item_category_list", 2)} AS category_2,
    {_token_sql("item_property_list", 0)} AS property_0, {_token_sql("item_property_list", 1)} AS property_1,
    {_token_sql("item_property_list", 2)} AS property_2, {_pair_key_sql(0)}"""
LIST_FEATURES_SQL = f"SELECT row_seq, {LIST_COLUMNS} FROM train_log"


def list_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each of a click's three list columns."""
    lengths = [
        lists.list_length(field).alias(f"{field}_length") for field in TEXT_FIELDS
    ]
    return read_train(spark, data_dir).select("row_seq", *lengths)


LIST_LENGTH_SQL = f"""
SELECT row_seq, {", ".join(f"{_length(field)} AS {field}_length" for field in TEXT_FIELDS)} FROM train_log"""


def list_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each click's first three categories (including the root) and first three properties."""
    tokens = [
        lists.list_token(field, index).alias(f"{prefix}_{index}")
        for prefix, field in TOKEN_LISTS.items()
        for index in LEADING_TOKENS
    ]
    return read_train(spark, data_dir).select("row_seq", *tokens)


_TOKENS = [
    f"{_token_sql(field, i)} AS {prefix}_{i}"
    for prefix, field in TOKEN_LISTS.items()
    for i in LEADING_TOKENS
]
LIST_TOKENS_SQL = f"SELECT row_seq, {', '.join(_TOKENS)} FROM train_log"


def pair_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first three categories predicted from each click's search query."""
    keys = [
        lists.pair_key("predict_category_property", i).alias(f"predict_category_{i}")
        for i in LEADING_TOKENS
    ]
    return read_train(spark, data_dir).select("row_seq", *keys)


PAIR_KEYS_SQL = (
    f"SELECT row_seq, {', '.join(map(_pair_key_sql, LEADING_TOKENS))} FROM train_log"
)

STAR_BUCKET = """
    CASE WHEN user_star_level IN (-1, 3000) THEN 1 WHEN user_star_level BETWEEN 3001 AND 3008 THEN 2
         WHEN user_star_level IN (3009, 3010) THEN 3 END AS user_star_level_"""
_OCCUPATION_BUCKET = """
    CASE WHEN user_occupation_id IN (-1, 2003) THEN 1 WHEN user_occupation_id IN (2004, 2005) THEN 2
         WHEN user_occupation_id = 2002 THEN 3 END AS user_occupation_id_"""
_AGE_BUCKET = """
    CASE WHEN user_age_level IN (-1, 1000, 1001) THEN 1
         WHEN user_age_level BETWEEN 1002 AND 1004 THEN user_age_level - 1000
         WHEN user_age_level = 1006 THEN 5 WHEN user_age_level IN (1005, 1007) THEN 6 END AS user_age_level_"""


def user_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each click's user star level, occupation and age level to coarse buckets."""
    return read_train(spark, data_dir).select(
        "row_seq", *map(user_bucket, USER_BUCKETS)
    )


USER_BUCKETS_SQL = (
    f"SELECT row_seq, {STAR_BUCKET}, {_OCCUPATION_BUCKET}, {_AGE_BUCKET} FROM train_log"
)


def bucket_user_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each star level's bucket and conversion rate, to check that rates within a bucket are similar."""
    return rates_by_bucket(read_train(spark, data_dir), "user_star_level")


_CODE_RATES = f"count(*) AS clicks, {POSITIVE_COUNT} AS purchases, avg(is_trade) AS rate FROM train_log GROUP BY ALL"
BUCKET_USER_STAR_SQL = f"SELECT user_star_level, {STAR_BUCKET}, {_CODE_RATES}"


def bucket_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each occupation's bucket and conversion rate, to check that rates within a bucket are similar."""
    return rates_by_bucket(read_train(spark, data_dir), "user_occupation_id")


BUCKET_OCCUPATION_SQL = (
    f"SELECT user_occupation_id, {_OCCUPATION_BUCKET}, {_CODE_RATES}"
)


def bucket_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each age level's bucket and conversion rate, to check that rates within a bucket are similar."""
    return rates_by_bucket(read_train(spark, data_dir), "user_age_level")


BUCKET_AGE_SQL = f"SELECT user_age_level, {_AGE_BUCKET}, {_CODE_RATES}"
