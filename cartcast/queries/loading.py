"""Queries that ingest and explore the click logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartcast.functions.clock import DEFAULT_CALENDAR
from cartcast.operators.selection import first_n_per_group, filter_any
from cartcast.queries.fragments import CLICKS, TRAIN_WITH_TIME
from cartcast.schema import FIELD_TYPES, FIELDS, REQUIRED_FIELDS, SPLITS
from cartcast.sources.deliveries import DeliveryStore, audit_lines
from cartcast.sources.logs import read_clicks, read_table, read_train
from cartcast.sources.scratch import resolve_output_folder

# Anomalies seen in the reports: a night-time spike, the top price levels and the lowest shop star level.
# Filtering on the derived day or hour would also work, but would prevent predicate pushdown for all the conditions.
SUSPICIOUS = (
    f"{DEFAULT_CALENDAR.during(day=4, hour=2)} AND is_trade = 1",
    "item_price_level >= 16",
    "shop_star_level = 5001",
)


def read_click_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw text files into a typed table and quarantine malformed lines."""
    store = DeliveryStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/deliveries"
    )
    return store.load(read_table(spark, data_dir, "log_lines")).clicks().drop("day")


def _field_is_valid_sql(place: int, name: str) -> str:
    field = f"fields[{place}]"
    sql_type = FIELD_TYPES[name]
    if sql_type == "string":
        return "true"
    pattern = "-?[0-9]+([.][0-9]+)?" if sql_type == "double" else "-?[0-9]+"
    predicate = f"regexp_full_match({field}, '{pattern}') AND try_cast({field} AS {sql_type}) IS NOT NULL"
    return (
        f"({predicate})"
        if name in REQUIRED_FIELDS
        else f"({field} = '' OR {predicate})"
    )


_PARSED_LINES = rf"""(
    SELECT *, CASE
        WHEN coalesce(header, '') NOT IN ('{" ".join(FIELDS)}', '{" ".join(FIELDS)} is_trade') THEN 'bad_header'
        WHEN place = 1 THEN 'header'
        WHEN line IS NULL OR len(fields) <> len(string_split(header, ' ')) THEN 'bad_field_count'
        WHEN {" AND ".join(_field_is_valid_sql(position, name) for position, name in enumerate(FIELDS, 1))}
            AND coalesce(fields[27], '0') IN ('0', '1') THEN 'accepted'
        ELSE 'bad_value' END AS verdict
    FROM (SELECT *, string_split(line, ' ') AS fields, first_value(line) OVER file AS header,
                 row_number() OVER file AS place
          FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS line FROM log_lines)
          WINDOW file AS (PARTITION BY file_name ORDER BY line_id)))"""
_TYPED_FIELDS = ", ".join(
    f"try_cast(nullif(fields[{position}], '') AS {sql_type}) AS {name}"
    for position, (name, sql_type) in enumerate(
        {**FIELD_TYPES, "is_trade": "int"}.items(), 1
    )
)
READ_CLICK_LOG_SQL = f"SELECT line_id, file_name, {_TYPED_FIELDS} FROM {_PARSED_LINES} WHERE verdict = 'accepted'"


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input file's accepted lines and its rejected lines by reason."""
    return audit_lines(read_table(spark, data_dir, "log_lines"))


INGEST_AUDIT_SQL = f"""
SELECT file_name, bool_and(verdict <> 'bad_header') AS header_ok, count(*) AS line_count,
       count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict = 'bad_header') AS bad_header,
       count(*) FILTER (verdict = 'bad_field_count') AS bad_field_count,
       count(*) FILTER (verdict = 'bad_value') AS bad_value
FROM {_PARSED_LINES} GROUP BY ALL"""


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training log and both test logs, adding a ``split`` column."""
    return read_clicks(spark, data_dir)


UNION_SPLITS_SQL = f"FROM {CLICKS}"


def head_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` clicks of each split."""
    return first_n_per_group(read_clicks(spark, data_dir), count, "split", SPLITS)


HEAD_ROWS_SQL = f"FROM {CLICKS} QUALIFY row_number() OVER (PARTITION BY split ORDER BY row_seq) <= 5"


def filter_rows(
    spark: SparkSession, data_dir: str, conditions: Sequence[str] = SUSPICIOUS
) -> DataFrame:
    """Return labelled clicks that match any of the SQL ``conditions``, which may reference ``day`` and ``hour``."""
    clicks_with_time = read_train(spark, data_dir).select(
        "*", DEFAULT_CALENDAR.day(), DEFAULT_CALENDAR.hour()
    )
    return filter_any(clicks_with_time, conditions).drop("day", "hour")


FILTER_ROWS_SQL = f"""
SELECT * EXCLUDE (day, hour) FROM {TRAIN_WITH_TIME}
WHERE (day = 4 AND hour = 2 AND is_trade = 1) OR item_price_level >= 16 OR shop_star_level = 5001"""
