"""Row selection: filtering, deterministic sampling and the first N rows per group."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BITS = 53


def filter_any(df: DataFrame, conditions: Sequence[str | Column]) -> DataFrame:
    """Keep the rows that match at least one condition, given as a SQL string or a Column."""
    predicates = [
        F.expr(condition) if isinstance(condition, str) else condition
        for condition in conditions
    ]
    return df.filter(reduce(or_, predicates, F.lit(False)))


def sample(
    df: DataFrame, fraction: float, seed: int = 0, id_cols: Sequence[str] = ("row_seq",)
) -> DataFrame:
    """Keep each row with probability ``fraction``.

    Sampling is based on a hash of the seed and ``id_cols``, which must uniquely identify a row. Unlike
    ``DataFrame.sample``, the result is therefore stable across repartitioning and task retries.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a sample's share lies between 0 and 1, unlike {fraction}")
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *id_cols), 64 - _HASH_BITS)
    return df.filter(row_hash < int(fraction * 2**_HASH_BITS))


def first_n_per_group(
    df: DataFrame,
    n: int,
    group_col: str,
    groups: Sequence[str],
    order_by: str = "row_seq",
) -> DataFrame:
    """Return the first ``n`` rows of each of ``groups`` by ``order_by``, which must be unique within a group.

    Only the grouping and ordering columns are scanned in full. The resulting cutoffs let the
    full-row scan skip nearly every file.
    """
    top_n_dfs = [
        df.filter(F.col(group_col) == group)
        .select(group_col, order_by)
        .orderBy(order_by)
        .limit(n)
        for group in groups
    ]
    cutoffs = dict(sorted(reduce(DataFrame.union, top_n_dfs).collect()))
    return filter_any(
        df,
        [
            (F.col(group_col) == group) & (F.col(order_by) <= cutoff)
            for group, cutoff in cutoffs.items()
        ],
    )
