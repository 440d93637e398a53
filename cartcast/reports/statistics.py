"""Exact summary statistics, correlations and distributions for numeric log data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.days import DEFAULT_DAY_SPLIT, DaySplit
from cartcast.functions.clock import DEFAULT_CALENDAR, LogCalendar
from cartcast.functions.literals import literal_frame
from cartcast.operators.correlation import compute_correlations, select_top_correlated
from cartcast.operators.distributions import density_curves, frequencies, histogram
from cartcast.operators.ranking import FIVE_NUMBER_QUANTILES, exact_quantiles
from cartcast.reports.conversion import brand_rates
from cartcast.schema import FIELD_TYPES, LABEL, NUMERIC_FIELDS
from cartcast.sources.scratch import checkpoint

MEASURED_COLUMNS = (
    *(name for name in NUMERIC_FIELDS if FIELD_TYPES[name] != "bigint"),
    LABEL,
)


def describe(df: DataFrame, columns: Sequence[str] = MEASURED_COLUMNS) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    unpivoted = df.unpivot([], list(columns), "column_name", "number")
    counts = checkpoint(frequencies(unpivoted, F.col("number"), ["column_name"]))
    means = counts.groupBy("column_name").agg(
        F.expr("sum(weight * value) / sum(weight) AS mean")
    )
    stddev = F.expr(
        "sqrt(try_divide(sum(weight * pow(value - mean, 2)), sum(weight) - 1)) AS std"
    )
    moments = (
        counts.join(F.broadcast(means), "column_name")
        .groupBy("column_name", "mean")
        .agg(stddev)
    )
    stats = moments.join(exact_quantiles(counts, "column_name"), "column_name")
    columns_df = literal_frame(df.sparkSession, zip(columns), "column_name string")
    summary = columns_df.join(stats, "column_name", "left").fillna({"n": 0})
    return summary.select("column_name", "n", "mean", "std", *FIVE_NUMBER_QUANTILES)


def field_correlations(
    log: DataFrame, clock: LogCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute pairwise Pearson correlations among the numeric fields, label, day and hour."""
    return compute_correlations(
        log.select("*", clock.day(), clock.hour()),
        [*NUMERIC_FIELDS, LABEL, "day", "hour"],
    )


def closest_to_label(
    log: DataFrame, count: int = 10, clock: LogCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return correlations among the ``count`` variables most positively correlated with the label, label included."""
    return select_top_correlated(field_correlations(log, clock), LABEL, count)


def popularity_histograms(log: DataFrame) -> DataFrame:
    """Compute histograms of brand conversion rates and of log-transformed click counts per item and per user."""
    values = brand_rates(log).selectExpr(
        "'brand_rate' AS series", "brand_rate AS number"
    )
    for entity in ("item", "user"):
        counts = log.groupBy(f"{entity}_id").count()
        values = values.union(counts.selectExpr(f"'{entity}_log_clicks'", "ln(count)"))
    return histogram(frequencies(values, F.col("number"), ["series"]), "series")


def daily_densities(clicks: DataFrame, days: DaySplit = DEFAULT_DAY_SPLIT) -> DataFrame:
    """Estimate density curves of click hour and clicks per user for each labelled and test day."""
    filtered_clicks = clicks.filter(
        days.clock.on_days((*days.labelled, *days.test))
    ).select("user_id", days.clock.day(), days.clock.hour())
    hours = filtered_clicks.selectExpr(
        "'hour' AS series", "day", "bigint(hour) AS number"
    )
    user_counts = (
        filtered_clicks.groupBy("day", "user_id")
        .count()
        .selectExpr("'user_clicks'", "day", "count")
    )
    return density_curves(
        frequencies(hours.union(user_counts), F.col("number"), ["series", "day"]),
        ["series", "day"],
    )
