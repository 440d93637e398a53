"""Five lookups of conversion rates, odds and counts, fitted on the labelled log.

The lookups share one long-format table (map_name, day, key_value, clicks, purchases, stat), so they
can be fitted in a single scan and updated incrementally with late-arriving data.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.days import DEFAULT_DAY_SPLIT, DaySplit
from cartcast.functions.rates import label_counts, mixed_rate, odds, summed_counts
from cartcast.operators.lookup import Lookup, join_lookup
from cartcast.schema import LABEL
from cartcast.sources.scratch import checkpoint


@dataclass(frozen=True)
class StatMap:
    """Definition of a lookup: its feature name, key column and statistic over label counts."""

    name: str
    key: str
    stat: Callable[[], Column]
    daily: bool = False
    sql_type: str = "double"


HOUR_ODDS = StatMap("hour_count", "hour", odds, daily=True)
LEVEL_CLICKS = StatMap(
    "collected_level_count",
    "item_collected_level",
    partial(F.col, "clicks"),
    daily=True,
    sql_type="bigint",
)
GENDER_RATE = StatMap("gender_trade_rate", "user_gender_id", mixed_rate)
PRICE_RATE = StatMap(
    "item_price_rate", "item_price_level", partial(mixed_rate, one_label=0.0)
)
SHOP_STAR_RATE = StatMap(
    "shop_star_rate", "shop_star_level", partial(mixed_rate, one_label=0.0)
)

STAT_MAPS = (HOUR_ODDS, LEVEL_CLICKS, GENDER_RATE, PRICE_RATE, SHOP_STAR_RATE)
STAT_COLUMNS = tuple(stat_map.name for stat_map in STAT_MAPS)
ENTRY_KEY_COLUMNS = ("map_name", "day", "key_value")


def fit_maps(
    log: DataFrame,
    days: DaySplit = DEFAULT_DAY_SPLIT,
    maps: Sequence[StatMap] = STAT_MAPS,
) -> DataFrame:
    """Fit daily maps per labelled day, and non-daily maps (stored with a null day) on the whole log.

    -1 is treated as a regular key, and null keys are skipped. To exclude days from the fit, filter the log first.
    """
    unpivoted_df = _unpivot_map_keys(log, days, maps).filter(
        ~_is_daily(maps) | F.col("day").isin(*days.labelled)
    )
    day = F.when(_is_daily(maps), F.col("day")).alias("day")
    return with_stat(
        unpivoted_df.groupBy("map_name", day, "key_value").agg(*label_counts()), maps
    )


def fit_past_maps(
    log: DataFrame,
    days: DaySplit = DEFAULT_DAY_SPLIT,
    maps: Sequence[StatMap] = STAT_MAPS,
) -> DataFrame:
    """Fit point-in-time maps for each day, using only data from earlier days.

    Daily maps use the previous day, and non-daily maps use all earlier labelled days.
    """
    unpivoted_df = _unpivot_map_keys(
        log.filter(days.clock.on_days(days.labelled)), days, maps
    )
    daily_counts = unpivoted_df.groupBy(
        "map_name", F.col("day").alias("source_day"), "key_value"
    ).agg(*label_counts())
    lag_days = F.col("day") - F.col("source_day")
    exploded_df = daily_counts.withColumn(
        "day", F.explode(F.lit([*days.labelled, *days.test]))
    )
    past_counts = exploded_df.filter(
        F.when(_is_daily(maps), lag_days == 1).otherwise(lag_days >= 1)
    )
    return with_stat(
        past_counts.groupBy(*ENTRY_KEY_COLUMNS).agg(*summed_counts()), maps
    )


def with_stat(entries: DataFrame, maps: Sequence[StatMap] = STAT_MAPS) -> DataFrame:
    """Compute each entry's ``stat`` from its clicks and purchases."""
    stat_exprs = [
        F.when(F.col("map_name") == stat_map.name, stat_map.stat()) for stat_map in maps
    ]
    return entries.withColumn("stat", F.coalesce(*stat_exprs).cast("double"))


def join_stat_maps(
    clicks: DataFrame,
    fitted_maps: Lookup,
    days: DaySplit = DEFAULT_DAY_SPLIT,
    maps: Sequence[StatMap] = STAT_MAPS,
) -> DataFrame:
    """Join the ``fit_maps`` statistics to clicks. Requires day and hour columns.

    Daily maps are looked up on the next labelled day, wrapping around so that test days also match.
    This leaks future labels to the model; use ``join_past_stat_maps`` to avoid target leakage.
    """
    labelled_days = sorted(days.labelled)
    period = labelled_days[-1] - labelled_days[0] + 1
    next_day = (
        F.pmod(F.col("day") + 1 - labelled_days[0], F.lit(period)) + labelled_days[0]
    )
    return _join_maps(
        clicks,
        fitted_maps,
        {stat_map: next_day if stat_map.daily else None for stat_map in maps},
    )


def join_past_stat_maps(
    clicks: DataFrame, fitted_maps: Lookup, maps: Sequence[StatMap] = STAT_MAPS
) -> DataFrame:
    """Join the ``fit_past_maps`` statistics to clicks. Requires day and hour columns."""
    return _join_maps(clicks, fitted_maps, dict.fromkeys(maps, F.col("day")))


def get_map_entries(fitted_maps: DataFrame, stat_map: StatMap) -> DataFrame:
    """Return a single map's entries with its day, key and feature columns."""
    return fitted_maps.filter(f"map_name = '{stat_map.name}'").selectExpr(
        "day",
        f"key_value AS {stat_map.key}",
        f"CAST(stat AS {stat_map.sql_type}) AS {stat_map.name}",
    )


def _join_maps(
    clicks: DataFrame, fitted_maps: Lookup, map_days: Mapping[StatMap, Column | None]
) -> DataFrame:
    for stat_map, map_day in map_days.items():
        if not fitted_maps.fits_broadcast():
            # The shuffle join reads the clicks twice, so checkpoint to avoid recomputing all upstream joins.
            clicks = checkpoint(clicks)
        entries = get_map_entries(fitted_maps.table, stat_map)
        if map_day is None:
            clicks = join_lookup(
                clicks, Lookup(entries.drop("day"), fitted_maps.size), [stat_map.key]
            )
        else:
            daily_lookup = Lookup(
                entries.withColumnRenamed("day", "map_day"), fitted_maps.size
            )
            clicks = join_lookup(
                clicks.withColumn("map_day", map_day),
                daily_lookup,
                ["map_day", stat_map.key],
            )
    return clicks.drop("map_day")


def _unpivot_map_keys(
    log: DataFrame, days: DaySplit, maps: Sequence[StatMap]
) -> DataFrame:
    dated_df = log.select("*", days.clock.day(), days.clock.hour())
    key_cols = [F.expr(f"{stat_map.key} AS {stat_map.name}") for stat_map in maps]
    return dated_df.unpivot(["day", LABEL], key_cols, "map_name", "key_value").filter(
        "key_value IS NOT NULL"
    )


def _is_daily(maps: Sequence[StatMap]) -> Column:
    return F.col("map_name").isin(
        [stat_map.name for stat_map in maps if stat_map.daily]
    )
