"""Reports comparing the train and test splits: size, id overlap, unseen keys and daily distributions."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.days import DEFAULT_DAY_SPLIT, DaySplit
from cartcast.functions.clock import DEFAULT_CALENDAR, LogCalendar
from cartcast.operators.ranking import with_row_number
from cartcast.schema import SPLITS, TEST_SPLITS, UNKNOWN

SCOPES = {**{split: (split,) for split in SPLITS}, "test": TEST_SPLITS, "all": SPLITS}


def train_or_test() -> Column:
    """Return the ``split`` column with both test splits mapped to ``test``."""
    return F.expr("if(split = 'train', 'train', 'test') AS split")


def rows_per_split() -> list[Column]:
    """Return one row count aggregate per split, aliased to the split name."""
    return [F.expr(f"count_if(split = '{split}') AS {split}") for split in SPLITS]


def sizes(clicks: DataFrame, clock: LogCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Compute the row count, share of rows, distinct click id count and time range for each scope in ``SCOPES``."""
    id_counts = (
        clicks.groupBy("instance_id")
        .agg(*rows_per_split())
        .selectExpr(
            f"struct({', '.join(_distinct_count_sql(scope) for scope in SCOPES)})"
        )
    )
    totals = clicks.selectExpr(
        *(_time_range_sql(scope, clock) for scope in SCOPES)
    ).withColumn("ids", id_counts.scalar())
    stack_args = ", ".join(f"'{scope}', `{scope}`, ids.`{scope}`" for scope in SCOPES)
    return totals.selectExpr(
        "`all`.row_count AS all_rows",
        f"stack({len(SCOPES)}, {stack_args}) AS (scope, totals, distinct_ids)",
    ).select(
        "scope",
        "totals.row_count",
        F.expr("try_divide(totals.row_count, all_rows) AS share"),
        "distinct_ids",
        clock.local_time("totals.earliest", "first_time"),
        clock.local_time("totals.latest", "last_time"),
    )


def time_ranges(clicks: DataFrame, clock: LogCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Return the local time of the first and last click in each split."""
    return clicks.groupBy("split").agg(
        clock.local_time(f"min({clock.column})", "first_time"),
        clock.local_time(f"max({clock.column})", "last_time"),
    )


def find_overlapping_keys(clicks: DataFrame, key: str = "instance_id") -> DataFrame:
    """Return one row per ``key`` and pair of splits that both contain it, with its row count in each."""
    pairs = [
        f"'{left}', '{right}', {left}, {right}"
        for left, right in combinations(SPLITS, 2)
    ]
    stack_expr = f"stack({len(pairs)}, {', '.join(pairs)}) AS (left_split, right_split, left_rows, right_rows)"
    return (
        clicks.groupBy(key)
        .agg(*rows_per_split())
        .filter(f"greatest({', '.join(SPLITS)}) < {' + '.join(SPLITS)}")
        .selectExpr(key, stack_expr)
        .filter("left_rows > 0 AND right_rows > 0")
        .select("left_split", "right_split", key, "left_rows", "right_rows")
    )


def value_counts(clicks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each value's train and test row counts (null if zero) and the test-to-train ratio."""
    unpivoted = clicks.unpivot("split", list(columns), "column_name", "key_value")
    counts = unpivoted.groupBy("column_name", "key_value").agg(
        F.expr("nullif(count_if(split = 'train'), 0) AS train_count"),
        F.expr("nullif(count_if(split <> 'train'), 0) AS test_count"),
    )
    return counts.withColumn("ratio", F.expr("test_count / train_count"))


def find_exclusive_keys(clicks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find known values of ``columns`` that occur only in the train log or only in the test logs."""
    return (
        value_counts(clicks, columns)
        .filter(f"key_value <> {UNKNOWN} AND ratio IS NULL")
        .selectExpr(
            "column_name",
            "key_value",
            "if(test_count IS NULL, 'train', 'test') AS only_in",
            "coalesce(train_count, test_count) AS clicks",
        )
    )


def cold_start_stats(clicks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count known test keys and their clicks per column, both in total and for keys unseen in the train log."""
    test_keys = value_counts(clicks, columns).filter(
        f"key_value <> {UNKNOWN} AND test_count > 0"
    )
    return (
        test_keys.groupBy("column_name")
        .agg(
            F.expr("count(*) AS test_keys"),
            F.expr("count_if(train_count IS NULL) AS new_keys"),
            F.expr("sum(test_count) AS test_clicks"),
            F.expr("sum(if(train_count IS NULL, test_count, 0)) AS new_clicks"),
        )
        .withColumn("new_share", F.expr("new_clicks / test_clicks"))
    )


def list_distinct_values(clicks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """List distinct values of ``columns`` in the train and test logs, numbered in ascending order, nulls last."""
    distinct_values = clicks.unpivot(
        train_or_test(), list(columns), "column_name", "key_value"
    ).distinct()
    with_domain = distinct_values.withColumn(
        "domain", F.concat_ws(".", "split", "column_name")
    )
    return with_row_number(
        with_domain, [F.asc_nulls_last("key_value")], within="domain"
    ).drop("domain")


def day_distances(clicks: DataFrame, days: DaySplit = DEFAULT_DAY_SPLIT) -> DataFrame:
    """Measure distribution shift between each labelled day and the test days.

    Compares click hour and depth (daily clicks per user-shop pair) by total variation distance, from
    0 (identical) to 1. Both distributions sum to 1, so the distance equals the sum of the positive
    differences (labelled minus test), and values absent from the labelled day need no row.
    """
    is_train = F.col("split") == "train"
    filtered_clicks = clicks.filter(
        F.when(is_train, days.clock.on_days(days.labelled)).otherwise(
            days.clock.on_days(days.test)
        )
    ).select("user_id", "shop_id", days.clock.day(), days.clock.hour())
    hours = filtered_clicks.selectExpr(
        "'hour' AS measure", "day", "bigint(hour) AS value", "1L AS weight"
    )
    user_shop_counts = filtered_clicks.groupBy("day", "user_id", "shop_id").count()
    depths = user_shop_counts.selectExpr(
        "'depth' AS measure", "day", "count AS value", "count AS weight"
    )

    labelled_day = F.when(F.col("day").isin(*days.labelled), F.col("day")).alias("day")
    counts = (
        hours.union(depths)
        .groupBy("measure", labelled_day, "value")
        .agg(F.sum("weight").alias("weight"))
    )
    shares = (
        counts.repartition("measure")
        .withColumn(
            "share", F.expr("weight / sum(weight) OVER (PARTITION BY measure, day)")
        )
        .withColumn(
            "test_share",
            F.expr("max(if(day IS NULL, share, 0)) OVER (PARTITION BY measure, value)"),
        )
        .withColumn(
            "has_test", F.expr("bool_or(day IS NULL) OVER (PARTITION BY measure)")
        )
    )
    distance = F.expr(
        "if(bool_or(has_test), least(1, sum(greatest(share - test_share, 0))), NULL) AS distance"
    )
    return shares.filter("day IS NOT NULL").groupBy("day", "measure").agg(distance)


def scope_filter_sql(scope: str) -> str:
    """Return a SQL predicate matching rows whose split belongs to ``scope``."""
    return f"split IN ({', '.join(map(repr, SCOPES[scope]))})"


def _distinct_count_sql(scope: str) -> str:
    return f"count_if({' + '.join(SCOPES[scope])} > 0) AS `{scope}`"


def _time_range_sql(scope: str, clock: LogCalendar) -> str:
    timestamp = f"if({scope_filter_sql(scope)}, {clock.column}, NULL)"
    return f"struct(count({timestamp}) AS row_count, min({timestamp}) AS earliest, max({timestamp}) AS latest) AS `{scope}`"
