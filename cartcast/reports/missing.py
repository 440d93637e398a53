"""Reports on missing values and their relationship to conversion."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.missing import (
    all_missing,
    missing_count,
    missing_names,
    present_sql,
)
from cartcast.functions.rates import conversion_rate
from cartcast.operators.ranking import with_row_number
from cartcast.operators.selection import filter_any, sample
from cartcast.reports.conversion import counts_by
from cartcast.reports.splits import train_or_test
from cartcast.schema import FIELDS, LABEL
from cartcast.sources.scratch import checkpoint

# Fields that tend to be missing together in the source data.
FIELD_GROUPS = {
    "user": (
        "user_gender_id",
        "user_age_level",
        "user_occupation_id",
        "user_star_level",
    ),
    "shop": ("shop_score_service", "shop_score_delivery", "shop_score_description"),
}


def by_field(clicks: DataFrame) -> DataFrame:
    """Count missing and present values per field in the train and test logs."""
    return _count_by_missingness(clicks, "split = 'train'").selectExpr(
        "column_name",
        "missing_met AS train_missing",
        "present_met AS train_present",
        "try_divide(missing_met, missing_met + present_met) AS train_share",
        "missing - missing_met AS test_missing",
        "present - present_met AS test_present",
        "try_divide(test_missing, test_missing + test_present) AS test_share",
        "try_divide(missing_met, test_missing) AS ratio",
    )


def against_label(log: DataFrame) -> DataFrame:
    """Compare conversion rates between rows where each field is missing and rows where it is present."""
    return _count_by_missingness(log, f"{LABEL} = 1").selectExpr(
        "column_name",
        "missing AS missing_rows",
        "missing_met AS missing_purchases",
        "try_divide(missing_met, missing) AS missing_rate",
        "present AS present_rows",
        "present_met AS present_purchases",
        "try_divide(present_met, present) AS present_rate",
    )


def shares(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row_count, missing_count and missing_share per group and field."""
    return _count_by_missingness(df, "true", by).selectExpr(
        *by,
        "column_name",
        "missing + present AS row_count",
        "missing AS missing_count",
        "try_divide(missing, missing + present) AS missing_share",
    )


def estimate_missing_rates(log: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Estimate each field's missing rate from a single uniform sample."""
    return shares(sample(log, fraction, seed)).withColumnRenamed(
        "row_count", "sample_size"
    )


def missing_fields_by_row(clicks: DataFrame) -> DataFrame:
    """Count and list each click's missing fields, ranking clicks within each split by descending count."""
    missing_by_row = clicks.select(
        "split",
        "row_seq",
        missing_count().alias("missing_count"),
        missing_names().alias("missing_columns"),
    )
    # A sort reads its input twice, so checkpoint these four columns to avoid rescanning the full log.
    return with_row_number(
        checkpoint(missing_by_row), [F.desc("missing_count"), "row_seq"], within="split"
    )


def missing_count_distribution(
    clicks: DataFrame, ignored_field: str = "user_gender_id"
) -> DataFrame:
    """Count clicks by number of missing fields. adjusted_count excludes those missing only ``ignored_field``."""
    missing_by_row = clicks.select(
        train_or_test(),
        missing_count().alias("missing_count"),
        all_missing([ignored_field]).alias("lacks_it"),
    )
    return (
        missing_by_row.groupBy("split", "missing_count")
        .agg(
            F.expr("count_if(missing_count > 0) AS row_count"),
            F.expr("count_if(missing_count > int(lacks_it)) AS adjusted_count"),
        )
        .filter("row_count > 0")
    )


def patterns(log: DataFrame) -> DataFrame:
    """Compute clicks, purchases and conversion rate for each observed combination of missing fields."""
    counts = counts_by(
        log.withColumn("missing_columns", missing_names()), "missing_columns"
    )
    return counts.withColumn("rate", conversion_rate())


def find_missing_field_groups(
    log: DataFrame, groups: Mapping[str, Sequence[str]] = FIELD_GROUPS
) -> DataFrame:
    """Return one row per click and ``column_group`` where all of the group's fields are missing."""
    conditions = {name: all_missing(fields) for name, fields in groups.items()}
    group_names = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    return filter_any(log, list(conditions.values())).withColumn(
        "column_group", F.explode(group_names)
    )


def _count_by_missingness(
    df: DataFrame, condition: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``present`` and ``missing`` rows per field, and how many of each satisfy ``condition``."""
    field_structs = ", ".join(
        f"struct('{field}' AS column_name, count_if({present_sql(field)}) AS present,"
        f" count_if({present_sql(field)} AND {condition}) AS present_met)"
        for field in FIELDS
    )
    totals = df.groupBy(*by).agg(
        F.expr("count(*) AS total"),
        F.expr(f"count_if({condition}) AS met"),
        F.expr(f"array({field_structs}) AS fields"),
    )
    per_field = totals.selectExpr(*by, "total", "met", "inline(fields)")
    return per_field.selectExpr(
        "*", "total - present AS missing", "met - present_met AS missing_met"
    )
