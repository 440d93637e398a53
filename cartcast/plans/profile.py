"""The standard set of exploratory reports on the three logs."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartcast.days import DEFAULT_DAY_SPLIT, DaySplit
from cartcast.reports import (
    activity,
    cardinality,
    conversion,
    hourly,
    missing,
    splits,
    statistics,
)
from cartcast.session import run_concurrently
from cartcast.sources.logs import Inputs
from cartcast.sources.scratch import checkpoint, scratch_space
from cartcast.sources.tables import Table


@scratch_space()
def profile(
    spark: SparkSession,
    inputs: Inputs,
    report_dir: str,
    days: DaySplit = DEFAULT_DAY_SPLIT,
) -> DataFrame:
    """Write each report as a table under ``report_dir`` and return the ``overview`` report."""
    clicks = inputs.clicks(spark)
    train_df = clicks.filter("split = 'train'").drop("split")

    def write_report(name: str, report_fn: Callable[[], DataFrame]) -> None:
        Table(spark, f"{report_dir}/{name}").replace(report_fn())

    def write_cardinalities() -> None:
        # Counting every value of every field is the most expensive step, so compute it once for both reports.
        summary_df = checkpoint(cardinality.summarise_fields(clicks))
        write_report("overview", partial(cardinality.overview, summary_df))
        write_report(
            "cardinality_report",
            partial(cardinality.differing_cardinalities, summary_df),
        )

    reports = {
        "top_correlated": partial(
            statistics.closest_to_label, train_df, clock=days.clock
        ),
        "duplicate_audit": partial(conversion.audit_duplicates, train_df),
        "split_sizes": partial(splits.sizes, clicks, days.clock),
        "missing_by_column": partial(missing.by_field, clicks),
        "missing_vs_label": partial(missing.against_label, train_df),
        "label_pivot": partial(conversion.labels_side_by_side, train_df),
        "day_hour_rate": partial(hourly.heat_map, train_df, days.clock),
        "daily_click_depth": partial(activity.label_group_sizes_by_day, train_df, days),
    }
    run_concurrently(
        spark,
        write_cardinalities,
        *(partial(write_report, name, fn) for name, fn in reports.items()),
    )
    return Table(spark, f"{report_dir}/overview").read()
