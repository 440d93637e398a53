"""Click count features per user, item and user-shop pair.

Counts include later clicks from the same day, so they are suited to end-of-day scoring. They are aggregated
and joined back to avoid skew: a window function would send all of a crawler's clicks to one task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.operators.lookup import Lookup, count_lookup, join_lookup
from cartcast.session import run_concurrently
from cartcast.sources.scratch import checkpoint

USER_DAILY_COUNTS = {"user_count": ("day", "user_id")}
ITEM_DAILY_COUNTS = {"item_count": ("day", "item_id")}
DAILY_COUNTS = USER_DAILY_COUNTS | ITEM_DAILY_COUNTS
USER_TOTAL_COUNTS = {"user_total_count": ("user_id",)}
SHOP_VISIT_KEYS = ("day", "user_id", "shop_id")


@dataclass(frozen=True)
class RepeatClickThresholds:
    """Maximum daily clicks on one shop at which a user is still likely to purchase."""

    usual_threshold: int = 3
    strict_threshold: int = 2
    strict_days: tuple[int, ...] = (2, 3, 4, 6, 7)

    def threshold(self) -> Column:
        """Return the threshold for each row's day as ``effe_th``."""
        is_strict_day = F.col("day").isin(*self.strict_days)
        return (
            F.when(is_strict_day, self.strict_threshold)
            .otherwise(self.usual_threshold)
            .alias("effe_th")
        )


DEFAULT_REPEAT_THRESHOLDS = RepeatClickThresholds()


def with_counts(
    rows: DataFrame, count_specs: Mapping[str, Sequence[str]] = DAILY_COUNTS
) -> DataFrame:
    """Add one column per ``count_specs`` entry, counting the rows that share its non-null keys."""
    # Most keys occur once, so omitting them makes the lookups much smaller.
    jobs = [
        partial(count_lookup, rows, keys, name, at_least=2)
        for name, keys in count_specs.items()
    ]
    for keys, lookup in zip(
        count_specs.values(), run_concurrently(rows.sparkSession, *jobs), strict=True
    ):
        rows = join_lookup(rows, lookup, keys)
    return rows.fillna(dict.fromkeys(count_specs, 1))


def find_visits_over_threshold(
    rows: DataFrame, gate: RepeatClickThresholds = DEFAULT_REPEAT_THRESHOLDS
) -> Lookup:
    """Return a lookup of (day, user, shop) groups whose row count, ``depth``, exceeds the day's threshold."""
    return Lookup.of(
        _aggregate_visits(rows).filter(F.col("depth") > gate.threshold()),
        weight="depth",
    )


def with_repeat_depth(
    rows: DataFrame,
    gate: RepeatClickThresholds = DEFAULT_REPEAT_THRESHOLDS,
    deep: Lookup | None = None,
) -> DataFrame:
    """Add effe_th, user_shop_count and user_shop_count_count. Requires a ``day`` column.

    Depth is the row count per day, user and shop. Above the day's threshold, user_shop_count is the depth
    and user_shop_count_count is the natural log of the number of rows with that depth on that day.
    Otherwise both are 0. Pass ``deep`` to reuse a ``find_visits_over_threshold`` result for the same rows.
    """
    deep = deep or find_visits_over_threshold(rows, gate)
    return _with_repeat_features(
        join_lookup(rows, deep, SHOP_VISIT_KEYS), deep.table, gate, ["row_seq"]
    ).drop("depth")


def compute_visit_counts(
    rows: DataFrame, gate: RepeatClickThresholds = DEFAULT_REPEAT_THRESHOLDS
) -> DataFrame:
    """Compute ``depth``, user_count and the ``with_repeat_depth`` counts per day, user and shop.

    The narrow result lets a wide log get all user count features in a single join.
    """
    visits = checkpoint(_aggregate_visits(rows))
    counted_df = with_group_total(
        visits,
        USER_DAILY_COUNTS["user_count"],
        "depth",
        "user_count",
        spread_by=["shop_id"],
    )
    return _with_repeat_features(counted_df, visits, gate, ["user_id", "shop_id"]).drop(
        "effe_th"
    )


def with_group_total(
    df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    output_col: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the sum of ``count_col`` over rows with the same ``keys``."""
    totals = df.groupBy(*keys).agg(
        F.sum(count_col).alias(output_col), F.count("*").alias("_groups")
    )
    joined_df = join_lookup(
        df, Lookup.of(totals.filter("_groups > 1"), weight="_groups"), keys, spread_by
    )
    return joined_df.withColumn(output_col, F.coalesce(output_col, count_col)).drop(
        "_groups"
    )


def _aggregate_visits(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SHOP_VISIT_KEYS).agg(F.count("*").alias("depth"))


def _with_repeat_features(
    rows: DataFrame,
    visits: DataFrame,
    gate: RepeatClickThresholds,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add the three ``with_repeat_depth`` columns. ``depth`` must be set on rows above the threshold."""
    depth_over_threshold = F.when(
        F.col("depth") > gate.threshold(), F.col("depth")
    ).alias("user_shop_count")
    depth_counts = (
        visits.groupBy("day", depth_over_threshold)
        .agg(F.sum("depth").alias("_rows"))
        .filter("user_shop_count > 0")
    )
    rows = rows.select("*", gate.threshold(), depth_over_threshold)
    joined_df = join_lookup(
        rows,
        Lookup.of(depth_counts, weight="_rows"),
        ["day", "user_shop_count"],
        spread_by,
    )
    count_exprs = {
        "user_shop_count": "coalesce(user_shop_count, 0)",
        "user_shop_count_count": "coalesce(ln(_rows), 0)",
    }
    return joined_df.withColumns(
        {name: F.expr(sql) for name, sql in count_exprs.items()}
    ).drop("_rows")
