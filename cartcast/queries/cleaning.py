"""Queries that clean the training log, with all rules combined or one rule at a time."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.features import cleaning
from cartcast.operators.duplicates import deduplicate_keep_first, find_duplicates
from cartcast.operators.lookup import anti_join
from cartcast.plans.prepare import store_clean_log
from cartcast.queries.fragments import DAY, MISSING_COUNT, POSITIVE_COUNT
from cartcast.reports.conversion import audit_duplicates
from cartcast.sources.logs import read_table, read_train
from cartcast.sources.scratch import resolve_output_folder

_PRICE_OUTLIER = (
    "(item_price_level IN (16, 17) OR (item_price_level = 0 AND is_trade = 1))"
)
_OUTCOMES = f"""(
    SELECT *, CASE WHEN row_seq > min(row_seq) OVER (PARTITION BY instance_id) THEN 'duplicate'
                   WHEN {_PRICE_OUTLIER} THEN 'price'
                   WHEN {MISSING_COUNT} >= 5 THEN 'sparse'
                   WHEN shop_id IN (SELECT shop_id FROM blocked_shops) THEN 'blocked_shop'
                   ELSE 'kept' END AS outcome
    FROM train_log)"""


def clean_clicks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training log after removing duplicates, price outliers, sparse rows and blocked shops."""
    blocked_shops = read_table(spark, data_dir, "blocked_shops")
    return store_clean_log(
        read_train(spark, data_dir),
        blocked_shops,
        resolve_output_folder(spark, output_dir),
    )


CLEAN_CLICKS_SQL = f"SELECT * EXCLUDE (outcome) FROM {_OUTCOMES} WHERE outcome = 'kept'"


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks and purchases that each cleaning rule removes per day."""
    return cleaning.audit_cleaning(
        read_train(spark, data_dir), read_table(spark, data_dir, "blocked_shops")
    )


CLEANING_AUDIT_SQL = f"""
SELECT {DAY} AS day, outcome, count(*) AS clicks, {POSITIVE_COUNT} AS purchases FROM {_OUTCOMES} GROUP BY ALL"""


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the training log on ``instance_id``, keeping the first row."""
    return deduplicate_keep_first(read_train(spark, data_dir))


DEDUP_KEEP_FIRST_SQL = (
    "FROM train_log QUALIFY row_seq = min(row_seq) OVER (PARTITION BY instance_id)"
)


def drop_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop clicks at outlier price levels and purchases at price level 0."""
    return read_train(spark, data_dir).filter(
        ~cleaning.DEFAULT_CLEANING_RULES.price_outlier()
    )


DROP_PRICE_OUTLIERS_SQL = f"FROM train_log WHERE {_PRICE_OUTLIER} IS NOT TRUE"


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop clicks with five or more missing fields."""
    return read_train(spark, data_dir).filter(~cleaning.DEFAULT_CLEANING_RULES.sparse())


DROP_SPARSE_ROWS_SQL = f"FROM train_log WHERE {MISSING_COUNT} < 5"


def drop_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all clicks on blocked shops."""
    return anti_join(
        read_train(spark, data_dir),
        read_table(spark, data_dir, "blocked_shops"),
        "shop_id",
    )


DROP_ENTITIES_SQL = "FROM train_log ANTI JOIN blocked_shops USING (shop_id)"


def drop_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a user's clicks on days when that user has more than 14 clicks."""
    return cleaning.drop_heavy_users(read_train(spark, data_dir))


DROP_HEAVY_USERS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY {DAY}, user_id) AS user_count FROM train_log QUALIFY user_count <= 14"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every labelled click with a duplicate ``instance_id``, along with the ID's row count."""
    return find_duplicates(read_train(spark, data_dir))


DUPLICATE_ROWS_SQL = """
SELECT *, count(*) OVER (PARTITION BY instance_id) AS dup_count FROM train_log QUALIFY dup_count > 1"""


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distinct shop, user and item counts and the conversion rate of rows with duplicate IDs."""
    return audit_duplicates(read_train(spark, data_dir))


DUPLICATE_AUDIT_SQL = f"""
SELECT count(*) AS dup_rows, count(DISTINCT instance_id) AS dup_ids, count(DISTINCT shop_id) AS dup_shops,
       count(DISTINCT user_id) AS dup_users, count(DISTINCT item_id) AS dup_items, avg(is_trade) AS dup_rate,
       (SELECT count(*) FROM train_log) AS all_rows, (SELECT avg(is_trade) FROM train_log) AS all_rate
FROM ({DUPLICATE_ROWS_SQL})"""
