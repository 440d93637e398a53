"""Duplicate detection and removal. Only keys are aggregated, so wide rows aren't shuffled when duplicates are few."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.lookup import Lookup, count_lookup, join_lookup


def flag_repeats(
    rows: DataFrame,
    key: str = "instance_id",
    order: str = "row_seq",
    among: DataFrame | None = None,
) -> DataFrame:
    """Add ``is_repeat``, which is true if an earlier row, by the unique column ``order``, has the same key.

    If ``rows`` was filtered from a larger log, pass that log as ``among`` to search it for earlier rows.
    """
    log = rows if among is None else among
    key_stats = log.groupBy(key).agg(
        F.count("*").alias("_copies"), F.min(order).alias("_first")
    )
    joined = join_lookup(
        rows,
        Lookup.of(key_stats.filter("_copies > 1"), weight="_copies"),
        [key],
        spread_by=[order],
    )
    return joined.withColumn(
        "is_repeat", F.expr(f"coalesce({order} > _first, false)")
    ).drop("_copies", "_first")


def deduplicate_keep_first(
    rows: DataFrame,
    key: str = "instance_id",
    order: str = "row_seq",
    among: DataFrame | None = None,
) -> DataFrame:
    """Keep the first row per key by ``order``; ``dropDuplicates`` would keep an arbitrary one."""
    return (
        flag_repeats(rows, key, order, among).filter("NOT is_repeat").drop("is_repeat")
    )


def find_duplicates(
    rows: DataFrame, key: str = "instance_id", order: str = "row_seq"
) -> DataFrame:
    """Return all rows whose key occurs more than once, with the occurrence count as ``dup_count``."""
    duplicate_counts = count_lookup(rows, [key], "dup_count", at_least=2)
    return join_lookup(rows, duplicate_counts, [key], spread_by=[order]).filter(
        "dup_count IS NOT NULL"
    )
