"""Reports on users' repeat clicks per item or shop and the associated conversion rates.

Clicks are pre-aggregated, so window partitions contain one row per day, label or distinct count
rather than a user's raw clicks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.days import DEFAULT_DAY_SPLIT, DaySplit
from cartcast.features.cleaning import HEAVY_USER_CLICKS
from cartcast.functions import rates
from cartcast.functions.clock import DEFAULT_CALENDAR, LogCalendar
from cartcast.operators.lookup import Lookup, count_lookup, join_lookup
from cartcast.operators.ranking import with_row_number
from cartcast.reports.conversion import counts_by
from cartcast.reports.splits import train_or_test
from cartcast.schema import LABEL
from cartcast.sources.logs import union_logs

_LABEL_GROUP_KEYS = ("user_id", "shop_id", LABEL)
_GROUP_SIZE_COLUMN = "user_shop_trade_count"
_GROUP_COUNT_COLUMN = "user_shop_trade_count_count"


def count_clicks_by(
    df: DataFrame, *keys: str | Column, name: str = "clicks"
) -> DataFrame:
    """Count rows grouped by ``keys``."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def item_repeat_distribution(logs_by_scope: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each named log, grouped by the click count of their user-item pair."""
    clicks = union_logs(
        {
            scope: log.select("user_id", "item_id")
            for scope, log in logs_by_scope.items()
        }
    )
    pair_counts = count_clicks_by(
        clicks, F.expr("split AS scope"), "user_id", "item_id", name="user_item_count"
    )
    return pair_counts.groupBy("scope", "user_item_count").agg(
        F.sum("user_item_count").alias("row_count")
    )


def with_label_group_sizes(log: DataFrame) -> DataFrame:
    """Add the size of each click's (user, shop, label) group and the number of groups of that size."""
    group_sizes = count_lookup(log, _LABEL_GROUP_KEYS, _GROUP_SIZE_COLUMN)
    size_counts = group_sizes.table.groupBy(_GROUP_SIZE_COLUMN).agg(
        F.count("*").alias(_GROUP_COUNT_COLUMN),
        F.sum(_GROUP_SIZE_COLUMN).alias("_rows"),
    )
    clicks_with_size = join_lookup(log, group_sizes, _LABEL_GROUP_KEYS)
    return join_lookup(
        clicks_with_size, Lookup.of(size_counts, weight="_rows"), [_GROUP_SIZE_COLUMN]
    ).drop("_rows")


def label_group_sizes_by_day(
    log: DataFrame, days: DaySplit = DEFAULT_DAY_SPLIT
) -> DataFrame:
    """Return the sizes of the (user, shop, label) groups active on each labelled day.

    Group sizes and the number of groups of each size are computed over the whole log, not per day.
    """
    day_flags = [f"seen_{i}" for i in range(len(days.labelled))]
    group_sizes = log.groupBy(*_LABEL_GROUP_KEYS).agg(
        F.count("*").alias(_GROUP_SIZE_COLUMN),
        *(
            F.bool_or(days.clock.on_days([day])).alias(flag)
            for day, flag in zip(days.labelled, day_flags, strict=True)
        ),
    )
    size_counts = group_sizes.groupBy(_GROUP_SIZE_COLUMN, LABEL).agg(
        F.count("*").alias("groups"),
        F.array(
            *(
                F.when(F.bool_or(flag), day)
                for day, flag in zip(days.labelled, day_flags, strict=True)
            )
        ).alias("days"),
    )
    size_totals = size_counts.withColumn(
        _GROUP_COUNT_COLUMN,
        F.sum("groups").over(Window.partitionBy(_GROUP_SIZE_COLUMN)),
    )
    return size_totals.selectExpr(
        "explode(array_compact(days)) AS day",
        _GROUP_SIZE_COLUMN,
        LABEL,
        _GROUP_COUNT_COLUMN,
    )


def users_by_daily_clicks(
    clicks: DataFrame, clock: LogCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count users by split (train or test), day and click count, and add the daily number of repeat users."""
    user_counts = count_clicks_by(
        clicks, train_or_test(), clock.day(), "user_id", name="user_count"
    )
    repeat_users = F.expr("sum(if(user_count > 1, users, 0))").over(
        Window.partitionBy("split", "day")
    )
    return count_clicks_by(
        user_counts, "split", "day", "user_count", name="users"
    ).withColumn("repeat_users", repeat_users)


def heavy_user_rates(
    log: DataFrame,
    threshold: int = HEAVY_USER_CLICKS,
    clock: LogCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return daily conversion rates for all users and for those with over ``threshold`` clicks in the whole log."""
    is_heavy_user = F.sum("clicks").over(Window.partitionBy("user_id")) > threshold
    user_days = counts_by(log, "user_id", clock.day()).withColumn(
        "heavy", is_heavy_user
    )
    heavy_counts = [
        F.expr(f"sum(if(heavy, {name}, 0)) AS heavy_{name}")
        for name in ("clicks", "purchases")
    ]
    return (
        user_days.groupBy("day")
        .agg(*heavy_counts, *rates.summed_counts())
        .select(
            "day",
            "clicks",
            "purchases",
            rates.conversion_rate().alias("rate"),
            "heavy_clicks",
            "heavy_purchases",
        )
        .withColumn("heavy_rate", F.try_divide("heavy_purchases", "heavy_clicks"))
    )


def rate_by_shop_depth(
    log: DataFrame, clock: LogCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return conversion rates by user-shop click count over one day, a trailing two-day window and the whole log."""
    user_shop_window = Window.partitionBy("user_id", "shop_id")
    depth_exprs = {
        "day": F.col("clicks"),
        "two_days": F.sum("clicks").over(
            user_shop_window.orderBy("visit_day").rangeBetween(-1, 0)
        ),
        "all": F.sum("clicks").over(user_shop_window),
    }
    visits = counts_by(
        log, "user_id", "shop_id", clock.day().alias("visit_day")
    ).withColumns(depth_exprs)
    depths = visits.unpivot(["clicks", "purchases"], list(depth_exprs), "span", "depth")
    return (
        depths.groupBy("span", "depth")
        .agg(*rates.summed_counts())
        .withColumn("rate", rates.conversion_rate())
    )


def order_click_sequences(
    log: DataFrame, clock: LogCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Assign row numbers ordered by shop, user and time, so each user-shop click sequence is chronological."""
    sort_columns = ["shop_id", "user_id", clock.column, "row_seq"]
    numbered = with_row_number(
        log.select(*sort_columns, "item_id", LABEL), sort_columns
    )
    return numbered.select(
        "position",
        "row_seq",
        "shop_id",
        "user_id",
        "item_id",
        clock.local_time(),
        LABEL,
    )
