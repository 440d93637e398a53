"""Streaming aggregations that maintain running counts. Each micro-batch upserts only the changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartcast.features.counts import (
    DEFAULT_REPEAT_THRESHOLDS,
    SHOP_VISIT_KEYS,
    RepeatClickThresholds,
)
from cartcast.functions import rates
from cartcast.functions.clock import DEFAULT_CALENDAR, LogCalendar
from cartcast.sources.tables import Table
from cartcast.streaming.runner import start


def start_hourly_conversion(
    clicks_df: DataFrame,
    table: Table,
    clock: LogCalendar = DEFAULT_CALENDAR,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains clicks, purchases, trade_rate and odds for each day and hour."""
    hourly_df = clicks_df.groupBy(clock.day(), clock.hour()).agg(*rates.label_counts())
    rates_df = hourly_df.withColumns(
        {"trade_rate": rates.conversion_rate(), "odds": rates.odds()}
    )
    return start(
        rates_df,
        table,
        lambda batch_df, name: table.upsert(batch_df, ["day", "hour"], name),
        trigger_interval,
    )


def start_repeat_clickers(
    clicks_df: DataFrame,
    table: Table,
    thresholds: RepeatClickThresholds = DEFAULT_REPEAT_THRESHOLDS,
    clock: LogCalendar = DEFAULT_CALENDAR,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that tracks users whose daily click count for a shop exceeds the threshold."""
    visits_df = (
        clicks_df.select("*", clock.day())
        .groupBy(*SHOP_VISIT_KEYS)
        .agg(
            thresholds.threshold(),
            F.count("*").alias("user_shop_count"),
            F.min(clock.column).alias("first_timestamp"),
            F.max(clock.column).alias("last_timestamp"),
        )
    )
    flagged_df = visits_df.filter("user_shop_count > effe_th")
    return start(
        flagged_df,
        table,
        lambda batch_df, name: table.upsert(batch_df, SHOP_VISIT_KEYS, name),
        trigger_interval,
    )
