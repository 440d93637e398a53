"""Incremental updates that apply late-arriving clicks to tables built from the training log."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.features.stat_maps import ENTRY_KEY_COLUMNS
from cartcast.plans.late_clicks import ClickStore, DailyCountStore, StatMapStore
from cartcast.queries.fragments import DAY, stat_maps_sql
from cartcast.sources.logs import read_table, table_path
from cartcast.sources.scratch import resolve_output_folder

DELIVERIES = ("train_log", "late_log")

_BOTH = f"""(
    SELECT 'train_log' AS source, {DAY} AS day, * FROM train_log UNION ALL SELECT 'late_log', {DAY}, * FROM late_log)"""


def merge_late_clicks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving clicks into the clicks table, keeping the first row received per ``instance_id``."""
    store = ClickStore(spark, f"{resolve_output_folder(spark, output_dir)}/clicks")
    for batch_name in DELIVERIES:
        store.merge(spark.read.parquet(table_path(data_dir, batch_name)), batch_name)
    return store.table.read()


MERGE_LATE_CLICKS_SQL = f"""
FROM {_BOTH} QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY source = 'late_log', row_seq) = 1"""


def refresh_stat_maps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the lookup tables with late-arriving clicks, without rescanning earlier clicks."""
    store = StatMapStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/stat_map_counts"
    )
    for batch_name in DELIVERIES:
        store.add(read_table(spark, data_dir, batch_name), batch_name)
    return store.table.read().select(*ENTRY_KEY_COLUMNS, "stat", "clicks", "status")


REFRESH_STAT_MAPS_SQL = f"""
SELECT whole.*, CASE WHEN late.clicks IS NULL THEN 'unchanged' WHEN late.clicks = whole.clicks THEN 'inserted'
                     ELSE 'updated' END AS status
FROM ({stat_maps_sql("(FROM train_log UNION ALL FROM late_log)")}) AS whole
LEFT JOIN ({stat_maps_sql("late_log")}) AS late
    ON whole.map_name = late.map_name AND whole.key_value = late.key_value
    AND whole.day IS NOT DISTINCT FROM late.day"""


def refresh_daily_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored daily counts with late-arriving clicks and return the upserted rows."""
    store = DailyCountStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/daily_counts"
    )
    for batch_name in DELIVERIES:
        store.add(read_table(spark, data_dir, batch_name), batch_name)
    upserted = store.table.read_commit(DELIVERIES[-1])
    return upserted.select(
        "source",
        "row_seq",
        "day",
        "user_count",
        "item_count",
        "old_user_count",
        "old_item_count",
    )


REFRESH_DAILY_COUNTS_SQL = f"""
SELECT source, row_seq, day,
       count(*) OVER (PARTITION BY day, user_id) AS user_count, count(*) OVER (PARTITION BY day, item_id) AS item_count,
       if(source = 'train_log', count(*) OVER (PARTITION BY source, day, user_id), NULL) AS old_user_count,
       if(source = 'train_log', count(*) OVER (PARTITION BY source, day, item_id), NULL) AS old_item_count
FROM {_BOTH} QUALIFY source = 'late_log' OR user_count <> old_user_count OR item_count <> old_item_count"""
