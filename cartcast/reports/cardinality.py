"""Exact distinct counts per field and split. Null and -1 each count as a distinct value."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.literals import literal_frame
from cartcast.reports.splits import SCOPES, rows_per_split
from cartcast.schema import (
    FIELDS,
    NUMERIC_FIELDS,
    RATING_FIELDS,
    SPLITS,
    TEXT_FIELDS,
    UNKNOWN,
)

_INTEGER_FIELDS = tuple(name for name in NUMERIC_FIELDS if name not in RATING_FIELDS)
_OVERVIEW_COLUMNS = (
    "row_count",
    "null_count",
    "sentinel_count",
    "distinct_count",
    "top_count",
)


def summarise_fields(clicks: DataFrame) -> DataFrame:
    """Return one wide summary row per field, as input for ``overview`` and ``differing_cardinalities``.

    Integer, double and string fields are aggregated separately to avoid type coercion.
    """
    summaries = [
        _summarise(clicks, fields)
        for fields in (_INTEGER_FIELDS, RATING_FIELDS, TEXT_FIELDS)
    ]
    field_names = literal_frame(clicks.sparkSession, zip(FIELDS), "column_name string")
    return field_names.join(
        reduce(DataFrame.union, summaries), "column_name", "left"
    ).fillna(0)


def overview(summary: DataFrame) -> DataFrame:
    """Return row, null, -1 sentinel and distinct counts and the top value's frequency, per split and field."""
    stack_args = ", ".join(
        f"'{split}', " + ", ".join(f"{split}_{name}" for name in _OVERVIEW_COLUMNS)
        for split in SPLITS
    )
    unpivoted = summary.selectExpr(
        "column_name",
        f"stack({len(SPLITS)}, {stack_args}) AS (split, {', '.join(_OVERVIEW_COLUMNS)})",
    )
    return unpivoted.select("split", "column_name", *_OVERVIEW_COLUMNS)


def differing_cardinalities(summary: DataFrame) -> DataFrame:
    """Return distinct counts per scope, excluding fields with equal cardinality in train, test and test_b."""
    return summary.selectExpr(
        "column_name",
        "all_distinct_count AS all_data",
        "train_distinct_count + test_distinct_count AS train_plus_test",
        *(
            f"{scope}_distinct_count AS {scope}"
            for scope in ("train", "test", "test_a", "test_b")
        ),
    ).filter("train <> test OR test <> test_b")


def check_functional_dependencies(
    log: DataFrame, dependencies: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the keys that map to multiple values for each (key, dependent) column pair in ``dependencies``."""
    return reduce(
        DataFrame.union,
        (
            _check_key_dependencies(log, key, columns)
            for key, columns in dependencies.items()
        ),
    )


def _check_key_dependencies(
    log: DataFrame, key: str, dependents: Sequence[str]
) -> DataFrame:
    """Check all dependent columns of ``key`` in a single aggregation.

    A key violates a dependency if the column's min and max differ, or if it has both null and non-null values.
    """
    violation_sql = (
        "min({0}) <> max({0}) OR count({0}) BETWEEN 1 AND count(*) - 1 AS {0}"
    )
    violation_flags = (
        _hash_text_fields(log)
        .groupBy(key)
        .agg(*(F.expr(violation_sql.format(name)) for name in dependents))
    )
    totals = violation_flags.agg(
        F.count("*").alias("key_count"),
        *(F.count_if(name).alias(name) for name in dependents),
    )
    return totals.unpivot(
        "key_count", list(dependents), "dependent", "violating_keys"
    ).selectExpr(
        f"'{key}' AS determinant",
        "dependent",
        "key_count",
        "violating_keys",
        "violating_keys = 0 AS holds",
    )


def _hash_text_fields(clicks: DataFrame) -> DataFrame:
    """Replace text fields with their SHA-256 digests to reduce shuffle size.

    These list fields are the widest columns and are only compared for equality.
    """
    return clicks.withColumns(
        {
            name: F.unhex(F.sha2(name, 256))
            for name in TEXT_FIELDS
            if name in clicks.columns
        }
    )


def _summarise(clicks: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    unpivoted = _hash_text_fields(clicks).unpivot(
        "split", list(fields), "column_name", "value"
    )
    is_sentinel = "false" if fields == TEXT_FIELDS else f"value = {UNKNOWN}"
    agg_exprs = [
        f"count_if({' + '.join(splits)} > 0) AS {scope}_distinct_count"
        for scope, splits in SCOPES.items()
    ]
    for split in SPLITS:
        agg_exprs += [
            f"sum({split}) AS {split}_row_count",
            f"sum(if(value IS NULL, {split}, 0)) AS {split}_null_count",
            f"sum(if({is_sentinel}, {split}, 0)) AS {split}_sentinel_count",
            f"max({split}) AS {split}_top_count",
        ]
    value_counts = unpivoted.groupBy("column_name", "value").agg(*rows_per_split())
    return value_counts.groupBy("column_name").agg(*map(F.expr, agg_exprs))
