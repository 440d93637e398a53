"""As-of lookups and tree ordering for numbered messages, without loading a whole conversation into one task."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from cartcast.sources.scratch import checkpoint

BLOCK_MESSAGES = 2**14

_END_MESSAGE_SENTINEL = 2**62


def with_latest_before(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    value: Column,
    block_messages: int = BLOCK_MESSAGES,
) -> DataFrame:
    """Add ``output_col``: the latest non-null ``value`` among rows with the same ``keys`` and a lower ``message``.

    Values must increase with ``message``. To handle skewed keys, windows are partitioned into blocks of
    message numbers, and each block carries only one value forward.
    """
    df = df.withColumn("block", F.expr(f"message DIV {block_messages}"))
    prior_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = df.groupBy(*keys, "block").agg(F.max(value).alias("last"))
    carried = carried.select(
        *keys, "block", F.max("last").over(prior_blocks).alias("carried")
    )
    prior_rows = (
        Window.partitionBy(*keys, "block")
        .orderBy("message")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    joined = df.join(carried.filter("carried IS NOT NULL"), [*keys, "block"], "left")
    return joined.withColumn(
        output_col, F.coalesce(F.max(value).over(prior_rows), "carried")
    ).drop("block", "carried")


def compute_reply_order(
    replies: DataFrame, block_messages: int = BLOCK_MESSAGES
) -> DataFrame:
    """Compute each ``message``'s ``position`` and ``depth`` in its tree, given its ``parent`` (null for a root).

    Both are zero-based, and message numbers must be non-negative. Positions follow a depth-first
    preorder traversal that visits the earliest reply first.

    An Euler tour enters and exits every message once. Each step points to its predecessor, and pointer
    doubling computes the prefix sums: first within each block of messages, which resolves most trees,
    then in a logarithmic number of joins, where no join key has more than a block's worth of rows.
    """
    # Model the exit from a message as an extra reply that sorts after all the real ones.
    exit_sql = f"2 * message + 1, message, {_END_MESSAGE_SENTINEL}"
    # Give each root a unique negative parent to avoid skew from all roots sharing one key.
    entry_sql = "2 * message, coalesce(parent, -1 - message), message"
    tour = replies.selectExpr(
        f"stack(2, {entry_sql}, {exit_sql}) AS (step, parent, message)"
    )
    reply = F.expr("if(step % 2 = 0, message, NULL)")
    tour = with_latest_before(
        tour, ["parent"], "elder", reply, block_messages
    ).selectExpr(
        "step",
        "if(parent < 0, NULL, coalesce(2 * elder + 1, 2 * parent)) AS before",
        "1 - step % 2 AS entered",
        "step % 2 AS exited",
    )

    blocks = tour.groupBy(F.expr(f"step DIV {2 * block_messages}"))
    steps, n_unresolved = _materialize_steps(
        blocks.applyInArrow(_sum_within_block, tour.schema.simpleString())
    )
    resolved: list[DataFrame] = []
    while n_unresolved:
        predecessors = reduce(DataFrame.union, resolved, steps).toDF(
            "before", "further", "more_entered", "more_exited"
        )
        resolved.append(steps.filter("before IS NULL"))
        doubled = steps.join(predecessors, "before").selectExpr(
            "step",
            "further AS before",
            "entered + more_entered AS entered",
            "exited + more_exited AS exited",
        )
        steps, n_unresolved = _materialize_steps(doubled)
    entry_steps = reduce(DataFrame.union, resolved, steps).filter("step % 2 = 0")
    return entry_steps.selectExpr(
        "step DIV 2 AS message",
        "entered - 1 AS position",
        "entered - exited - 1 AS depth",
    )


def _materialize_steps(steps: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the steps and, in the same pass, count the entry steps not yet resolved to the start of their tour."""
    observation = Observation()
    checkpointed = checkpoint(
        steps.observe(
            observation,
            F.expr("count_if(before IS NOT NULL AND step % 2 = 0) AS n_open"),
        )
    )
    return checkpointed, observation.get["n_open"]


def _sum_within_block(steps: pa.Table) -> pa.Table:
    """Sum counts by pointer doubling until each step points outside the block or reaches the start of its tour."""
    pointers = (
        pc.index_in(steps["before"], value_set=steps["step"])
        .fill_null(-1)
        .to_numpy()
        .copy()
    )
    earliest = np.arange(len(steps))
    counts = np.stack([steps["entered"].to_numpy(), steps["exited"].to_numpy()])
    while (active := np.flatnonzero(pointers >= 0)).size:
        predecessors = pointers[active]
        counts[:, active] += counts[:, predecessors]
        earliest[active], pointers[active] = (
            earliest[predecessors],
            pointers[predecessors],
        )
    return pa.table(
        [steps["step"], steps["before"].take(earliest), *counts],
        names=steps.column_names,
    )
