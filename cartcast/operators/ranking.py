"""Consecutive row numbers and exact quantiles, without moving a whole group to one partition.

Rows are range-partitioned into sorted blocks, one per task. Only the block sizes are collected; a row's
number is its offset within its block plus the sizes of the preceding blocks.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.literals import nested_literal
from cartcast.sources.scratch import checkpoint

FIVE_NUMBER_QUANTILES = {
    "min_value": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "max_value": 1.0,
}


class _GroupSegment(NamedTuple):
    """The rows of one group within one block. There are fewer segments than blocks and groups combined."""

    block: int
    group: str
    first_id: int
    weight: int
    weight_before: int


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str = "position",
    within: str | None = None,
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``, ordered by ``order_by``.

    ``order_by`` must break all ties. Numbering restarts for each value of ``within``, a string
    column with a fixed set of values, such as split or column names.
    """
    sorted_df, segments = _sort_into_blocks(df, order_by, within, F.lit(1))
    offset = _lookup_segment_value(
        segments, [start + seg.weight_before - seg.first_id for seg in segments], within
    )
    return sorted_df.withColumn(output_col, F.col("_id") + offset).drop("_id", "_block")


def with_exclusive_prefix_sum(
    df: DataFrame,
    order_by: Sequence[str | Column],
    weight_col: str,
    within: str | None = None,
) -> DataFrame:
    """Add ``total_before``: the sum of ``weight_col`` over the preceding rows, ordered as in ``with_row_number``."""
    sorted_df, segments = _sort_into_blocks(df, order_by, within, F.col(weight_col))
    total_before = _running_total(segments, weight_col, within) - F.col(weight_col)
    return sorted_df.withColumn("total_before", total_before).drop("_id", "_block")


def exact_quantiles(
    counts_df: DataFrame,
    within: str,
    quantiles: Mapping[str, float] = FIVE_NUMBER_QUANTILES,
) -> DataFrame:
    """Compute exact quantiles from a frequency table with the columns ``within``, ``value`` and ``weight``.

    Returns one row per group, with ``n`` and a column for each of ``quantiles``. Quantile p is linearly
    interpolated at the 0-based position p*(n-1). Only the blocks containing those positions are processed.
    """
    sorted_df, segments = _sort_into_blocks(
        counts_df, ["value"], within, F.col("weight")
    )
    totals = {seg.group: seg.weight_before + seg.weight for seg in segments}
    segments = [
        seg
        for seg in segments
        if any(
            _contains_position(seg, p * (totals[seg.group] - 1))
            for p in quantiles.values()
        )
    ]
    cumulative_df = (
        sorted_df.withColumn(
            "n",
            _lookup_segment_value(
                segments, [totals[seg.group] for seg in segments], within
            ),
        )
        .filter("n IS NOT NULL")
        .withColumn("seen", _running_total(segments, "weight", within))
    )
    return cumulative_df.groupBy(within, "n").agg(
        *(_interpolate_quantile(p).alias(name) for name, p in quantiles.items())
    )


def _sort_into_blocks(
    df: DataFrame, order_by: Sequence[str | Column], within: str | None, weight: Column
) -> tuple[DataFrame, list[_GroupSegment]]:
    sorted_df = df.orderBy(*([within] if within else []), *order_by)
    # Checkpoint, because recomputing the sort would choose different partition boundaries.
    sorted_df = checkpoint(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _block",
            "monotonically_increasing_id() AS _id",
        )
    )
    sizes_df = sorted_df.groupBy("_block", _group_key(within)).agg(
        F.min("_id").alias("first_id"), F.sum(weight)
    )
    segments: list[_GroupSegment] = []
    running_totals: Counter[str] = Counter()
    for block, group, first_id, segment_weight in sorted(
        sizes_df.collect(), key=lambda row: row.first_id
    ):
        segments.append(
            _GroupSegment(block, group, first_id, segment_weight, running_totals[group])
        )
        running_totals[group] += segment_weight
    return sorted_df, segments


def _lookup_segment_value(
    segments: Sequence[_GroupSegment], values: Sequence[int], within: str | None
) -> Column:
    """Return the value for each row's segment, or null if the segment isn't in ``segments``."""
    blocks: list[dict[str, int]] = [
        {} for _ in range(segments[-1].block + 1 if segments else 0)
    ]
    for seg, value in zip(segments, values, strict=True):
        blocks[seg.block][seg.group] = value
    return F.try_element_at(
        F.get(nested_literal(blocks, "array<map<string, bigint>>"), "_block"),
        _group_key(within),
    )


def _running_total(
    segments: Sequence[_GroupSegment], weight_col: str, within: str | None
) -> Column:
    window = (
        Window.partitionBy("_block", _group_key(within))
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _lookup_segment_value(
        segments, [seg.weight_before for seg in segments], within
    ) + F.sum(weight_col).over(window)


def _group_key(within: str | None) -> Column:
    return F.col(within) if within else F.lit("all")


def _contains_position(segment: _GroupSegment, position: float) -> bool:
    return (
        segment.weight_before <= math.ceil(position)
        and math.floor(position) < segment.weight_before + segment.weight
    )


def _interpolate_quantile(probability: float) -> Column:
    position = f"({probability!r}D * (n - 1))"
    lower = f"min(if(seen > floor({position}), value, NULL))"
    upper = f"min(if(seen > ceil({position}), value, NULL))"
    return F.expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")
