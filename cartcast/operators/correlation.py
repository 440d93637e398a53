"""Single-pass Pearson correlation across many columns, using pairwise-complete rows.

Spark ML's correlation requires rows without nulls, and one SQL aggregate per pair generates more code
than the JVM will compile. Instead, each task uses matrix products to reduce its Arrow batches to
per-pair moments, which Spark then merges.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.literals import literal_frame, nested_literal
from cartcast.sources.scratch import checkpoint

# Pickle this module by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INT64 = np.iinfo(np.int64)
_MOMENTS_SCHEMA = (
    "pair bigint, n bigint, products double, origin_a double, origin_b double, mean_a double, mean_b double, "
    "squares_a double, squares_b double, low_a bigint, low_b bigint, high_a bigint, high_b bigint"
)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered pair of ``columns``: column_a, column_b, n and the Pearson correlation r.

    n counts the rows where both columns are non-null. r is null if either is constant in those rows.
    """
    width = len(columns)
    dtypes = dict(df.dtypes)
    numeric_df = df.selectExpr(
        *(
            name if dtypes[name] == "bigint" else f"double({name}) AS {name}"
            for name in columns
        )
    )
    merged = _merge_moments(
        numeric_df.mapInArrow(
            partial(_compute_partition_moments, width=width), _MOMENTS_SCHEMA
        )
    )
    pair_rows = [
        (column_a, column_b, min(a, b) * width + max(a, b))
        for a, column_a in enumerate(columns)
        for b, column_b in enumerate(columns)
    ]
    pairs = literal_frame(
        df.sparkSession, pair_rows, "column_a string, column_b string, pair bigint"
    )
    return pairs.join(merged, "pair", "left").selectExpr(
        "column_a", "column_b", "coalesce(n, 0) AS n", "r"
    )


def select_top_correlated(matrix: DataFrame, target: str, top_n: int) -> DataFrame:
    """Filter ``matrix`` to the ``top_n`` columns with the highest signed correlation with ``target``.

    Their ranks are added as rank_a and rank_b. The target itself ranks first, and ties are broken by name.
    """
    matrix = checkpoint(matrix)
    target_pairs = matrix.filter((F.col("column_b") == target) & F.col("r").isNotNull())
    top_rows = target_pairs.orderBy(
        F.col("column_a") != target, F.desc("r"), "column_a"
    ).take(top_n)
    ranks = nested_literal(
        {row.column_a: rank for rank, row in enumerate(top_rows, 1)}, "map<string, int>"
    )
    ranked = matrix.withColumns(
        {f"rank_{side}": F.try_element_at(ranks, f"column_{side}") for side in "ab"}
    )
    return ranked.dropna(subset=["rank_a", "rank_b"]).select(
        "column_a", "column_b", "rank_a", "rank_b", "r"
    )


def _compute_partition_moments(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's pairwise moments. Matrix cell [a, b] describes column a where a and b are non-null.

    Values are shifted by their column's first non-null value to avoid precision loss on large ids and timestamps.
    ``low`` and ``high`` are the min and max of the values' bit patterns, an exact test for constant columns.
    """
    n, sums, squares, products = np.zeros((4, width, width))
    low = np.full((width, width), _INT64.max)
    high = np.full((width, width), _INT64.min)
    origin = np.zeros(width)
    for batch in batches:
        columns = [column.fill_null(0).to_numpy() for column in batch.columns]
        is_valid = np.array(
            [
                column.is_valid().to_numpy(zero_copy_only=False)
                for column in batch.columns
            ]
        )
        for col_idx in np.flatnonzero((n.diagonal() == 0) & is_valid.any(axis=1)):
            origin[col_idx] = columns[col_idx][is_valid[col_idx].argmax()]
        shifted = np.where(is_valid, list(map(_subtract_origin, columns, origin)), 0.0)
        indicators = is_valid.astype(float)
        n += indicators @ indicators.T
        sums += shifted @ indicators.T
        squares += shifted**2 @ indicators.T
        products += shifted @ shifted.T
        # Adding 0 normalizes -0.0 to 0.0.
        bits = np.array([(column + 0).view(np.int64) for column in columns])
        low = np.minimum(low, _pairwise_extrema(np.minimum, _INT64.max, bits, is_valid))
        high = np.maximum(
            high, _pairwise_extrema(np.maximum, _INT64.min, bits, is_valid)
        )

    a, b = np.nonzero(np.triu(n))
    means = sums / np.maximum(n, 1)
    moments = {
        "pair": a * width + b,
        "n": n[a, b].astype(np.int64),
        "products": (products - sums * means.T)[a, b],
    }
    moments |= {"origin_a": origin[a], "origin_b": origin[b]}
    column_stats = {
        "mean": means,
        "squares": squares - sums * means,
        "low": low,
        "high": high,
    }
    for name, matrix in column_stats.items():
        moments |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
    yield pa.RecordBatch.from_pydict(moments)


def _subtract_origin(values: np.ndarray, origin: float) -> np.ndarray:
    """Subtract ``origin``, splitting integers into 32-bit halves to preserve low-order digits and avoid overflow."""
    if values.dtype != np.int64:
        return values - origin
    int_origin = int(origin)
    return ((values >> 32) - (int_origin >> 32)) * 2.0**32 + (
        (values & 0xFFFFFFFF) - (int_origin & 0xFFFFFFFF)
    )


def _pairwise_extrema(
    reducer: np.ufunc, initial: int, values: np.ndarray, is_valid: np.ndarray
) -> np.ndarray:
    """Compute the min or max per pair, reducing complete rows once and only rows with nulls column by column."""
    is_complete = is_valid.all(axis=0)
    complete_extrema = reducer.reduce(
        values, axis=1, initial=initial, where=is_complete
    )
    values, is_valid = values[:, ~is_complete], is_valid[:, ~is_complete]
    incomplete_extrema = [
        reducer.reduce(values, axis=1, initial=initial, where=is_valid & has_b)
        for has_b in is_valid
    ]
    return reducer(complete_extrema, incomplete_extrema).T


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Merge partition moments around each pair's overall means to compute r (Chan, Golub and LeVeque, 1979)."""
    for side in "ab":
        mean = F.expr(
            f"mean_{side} + (origin_{side} - min(origin_{side}) OVER (PARTITION BY pair))"
        )
        delta = F.expr(
            f"mean_{side} - sum(n * mean_{side}) OVER (PARTITION BY pair) / sum(n) OVER (PARTITION BY pair)"
        )
        moments = moments.withColumn(f"mean_{side}", mean).withColumn(
            f"gap_{side}", delta
        )
    pooled = moments.groupBy("pair").agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(products + n * gap_a * gap_b) AS products"),
        F.expr(
            "sqrt(sum(squares_a + n * gap_a * gap_a) * sum(squares_b + n * gap_b * gap_b)) AS spread"
        ),
        F.expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS varies"),
    )
    r = "if(varies AND spread > 0, greatest(-1, least(1, products / spread)), NULL) AS r"
    return pooled.selectExpr("pair", "n", r)
