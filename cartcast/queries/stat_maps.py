"""Queries that fit the five statistic lookups and join them to clicks, together or individually."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartcast.days import assign_roles
from cartcast.features import stat_maps
from cartcast.features.stat_maps import STAT_COLUMNS, STAT_MAPS, StatMap
from cartcast.operators.lookup import Lookup
from cartcast.plans.prepare import write_stat_maps
from cartcast.queries.fragments import (
    STAT_MAP_FORMULAS,
    PLANNED_CLICKS,
    TRAIN_WITH_TIME,
    stat_maps_sql,
)
from cartcast.sources.logs import read_clicks, read_train
from cartcast.sources.scratch import resolve_output_folder


def _fit_stat_map(spark: SparkSession, data_dir: str, stat_map: StatMap) -> DataFrame:
    entries = stat_maps.get_map_entries(
        stat_maps.fit_maps(read_train(spark, data_dir), maps=[stat_map]), stat_map
    )
    return entries if stat_map.daily else entries.drop("day")


def _read_clicks_with_stats(
    spark: SparkSession, data_dir: str, maps: Sequence[StatMap]
) -> DataFrame:
    lookup = Lookup.of(stat_maps.fit_maps(read_train(spark, data_dir), maps=maps))
    clicks = stat_maps.join_stat_maps(
        assign_roles(read_clicks(spark, data_dir)), lookup, maps=maps
    )
    return clicks.select(
        "split", "row_seq", "day", *(stat_map.name for stat_map in maps)
    )


def _stat_map_sql(name: str) -> str:
    key, stat, daily = STAT_MAP_FORMULAS[name]
    entries = f"{key}, {stat} AS {name} FROM {TRAIN_WITH_TIME} WHERE {key} IS NOT NULL"
    return (
        f"SELECT day, {entries} AND day BETWEEN 1 AND 7 GROUP BY ALL"
        if daily
        else f"SELECT {entries} GROUP BY ALL"
    )


def _lookups_sql(daily_filter: str, global_filter: str) -> str:
    """Build a correlated subquery per lookup over filtered training rows. The outer alias must be ``click``."""
    return ", ".join(
        f"""(SELECT {stat} FROM {TRAIN_WITH_TIME} WHERE {key} = click.{key} AND {daily_filter if daily else global_filter}
             GROUP BY {key}) AS {name}"""
        for name, (key, stat, daily) in STAT_MAP_FORMULAS.items()
    )


def fit_stat_maps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the five lookups of conversion rates, odds and counts."""
    saved_maps = write_stat_maps(
        read_train(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
    return saved_maps.select(*stat_maps.ENTRY_KEY_COLUMNS, "stat")


FIT_STAT_MAPS_SQL = f"SELECT * EXCLUDE (clicks) FROM ({stat_maps_sql('train_log')})"


def attach_stat_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all five lookups to the clicks. The two daily lookups use the next day in the weekly cycle."""
    return _read_clicks_with_stats(spark, data_dir, STAT_MAPS)


CYCLE_LOOKUPS = _lookups_sql("day = click.day % 7 + 1", "true")
ATTACH_STAT_MAPS_SQL = (
    f"SELECT split, row_seq, day, {CYCLE_LOOKUPS} FROM {PLANNED_CLICKS} AS click"
)


def leak_free_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all five lookups to the clicks, fitting only on earlier days to prevent target leakage."""
    lookup = Lookup.of(stat_maps.fit_past_maps(read_train(spark, data_dir)))
    clicks = stat_maps.join_past_stat_maps(
        assign_roles(read_clicks(spark, data_dir)), lookup
    )
    return clicks.select("split", "row_seq", "day", *STAT_COLUMNS)


LEAK_FREE_RATES_SQL = f"""
SELECT split, row_seq, day, {_lookups_sql("day >= 1 AND day = click.day - 1", "day >= 1 AND day < click.day")}
FROM {PLANNED_CLICKS} AS click"""


def attach_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join only the global lookups to the clicks: conversion rates by gender, price level and shop star level."""
    return _read_clicks_with_stats(
        spark, data_dir, [stat_map for stat_map in STAT_MAPS if not stat_map.daily]
    )


ATTACH_STAT_SQL = f"SELECT * EXCLUDE (hour_count, collected_level_count) FROM ({ATTACH_STAT_MAPS_SQL})"


def attach_shifted_day_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join only the daily lookups to the clicks: the next day's odds by hour and click count by bookmark level."""
    return _read_clicks_with_stats(
        spark, data_dir, [stat_map for stat_map in STAT_MAPS if stat_map.daily]
    )


ATTACH_SHIFTED_DAY_STAT_SQL = f"""
SELECT split, row_seq, day, hour_count, collected_level_count FROM ({ATTACH_STAT_MAPS_SQL})"""


def hourly_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion odds per labelled day and hour, or null where only one class is present."""
    return _fit_stat_map(spark, data_dir, stat_maps.HOUR_ODDS)


HOURLY_ODDS_SQL = _stat_map_sql("hour_count")


def daily_level_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per labelled day and bookmark level."""
    return _fit_stat_map(spark, data_dir, stat_maps.LEVEL_CLICKS)


DAILY_LEVEL_COUNT_SQL = _stat_map_sql("collected_level_count")


def gender_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion rate per gender, or null where only one class is present."""
    return _fit_stat_map(spark, data_dir, stat_maps.GENDER_RATE)


GENDER_RATE_SQL = _stat_map_sql("gender_trade_rate")


def price_level_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion rate per price level, or 0 where only one class is present."""
    return _fit_stat_map(spark, data_dir, stat_maps.PRICE_RATE)


PRICE_LEVEL_RATE_SQL = _stat_map_sql("item_price_rate")


def shop_star_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion rate per shop star level, or 0 where only one class is present."""
    return _fit_stat_map(spark, data_dir, stat_maps.SHOP_STAR_RATE)


SHOP_STAR_RATE_SQL = _stat_map_sql("shop_star_rate")
