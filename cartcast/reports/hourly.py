"""Traffic and conversion reports by day and hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.days import DEFAULT_DAY_SPLIT, DaySplit
from cartcast.functions.clock import DEFAULT_CALENDAR, LogCalendar
from cartcast.operators.distributions import bootstrap_means, box_plot_stats
from cartcast.reports.conversion import rates_per_mille
from cartcast.schema import LABEL


def traffic(clicks: DataFrame, clock: LogCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Count clicks per day and hour, with the daily total and each hour's share of it."""
    hourly_counts = clicks.groupBy(clock.day(), clock.hour()).agg(
        F.count("*").alias("clicks")
    )
    with_total = hourly_counts.withColumn(
        "day_clicks", F.sum("clicks").over(Window.partitionBy("day"))
    )
    return with_total.withColumn("share", F.expr("clicks / day_clicks"))


def heat_map(log: DataFrame, clock: LogCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Compute the conversion rate and the per-mille rate (rounded to one decimal place) per day and hour."""
    return rates_per_mille(log, clock.day(), clock.hour())


def label_volume(log: DataFrame, days: DaySplit = DEFAULT_DAY_SPLIT) -> DataFrame:
    """Compute the click count and its natural log per labelled day, hour and label."""
    grouped = _labelled_days(log, days).groupBy(
        days.clock.day(), days.clock.hour(), LABEL
    )
    return grouped.agg(
        F.expr("count(*) AS clicks"), F.expr("ln(count(*)) AS log_clicks")
    )


def volume_box_stats(log: DataFrame, days: DaySplit = DEFAULT_DAY_SPLIT) -> DataFrame:
    """Compute box plot statistics of daily log_clicks per hour and label, weighting days by click count."""
    volumes = label_volume(log, days).withColumnsRenamed(
        {"log_clicks": "value", "clicks": "weight"}
    )
    return box_plot_stats(volumes, ["hour", LABEL])


def mean_rates(
    log: DataFrame, days: DaySplit = DEFAULT_DAY_SPLIT, seed: int = 0
) -> DataFrame:
    """Compute the unweighted mean of daily conversion rates per hour, with a 95% bootstrap confidence interval."""
    daily_rates = heat_map(_labelled_days(log, days), days.clock)
    means = bootstrap_means(daily_rates, "trade_rate", ["hour"], seed=seed)
    return means.withColumnsRenamed({"n": "day_count", "mean": "mean_rate"})


def _labelled_days(log: DataFrame, days: DaySplit) -> DataFrame:
    return log.filter(days.clock.on_days(days.labelled))
