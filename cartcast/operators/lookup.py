"""Skew-aware left joins from a large log to a lookup table of any size.

The lookup table is materialized and its size estimated first. A small table is broadcast, which avoids
shuffling the log. Otherwise both sides are shuffled, and each hot key is salted in proportion to
its share of the log. If the log is wider than the table, a shuffle hash join is used, since sorting
the log would cause another spill to disk.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cartcast.functions.literals import literal_frame
from cartcast.sources.scratch import checkpoint, stage

BROADCAST_LIMIT_SETTING = "spark.cartcast.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_ROW_OVERHEAD_BYTES = 24
_SLICES_PER_TASK = 4
_MIN_SLICES = 256
_HASH_TABLE_BYTES = 64 * 2**20


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with an upper bound on its in-memory size in bytes.

    ``weight`` optionally names a column holding the log's row count per key, so that hot keys
    can be detected without scanning the log. If those counts are in a separate table with one
    row per key, pass it as ``traffic``; ``weight`` then names a column of that table.
    """

    table: DataFrame
    size: int
    weight: str | None = None
    traffic: DataFrame | None = None

    @classmethod
    def of(
        cls,
        table: DataFrame,
        weight: str | None = None,
        traffic: DataFrame | None = None,
    ) -> "Lookup":
        """Materialize ``table`` and estimate its size in the same pass."""
        observation = Observation()
        table = checkpoint(
            table.observe(observation, F.expr(f"sum({_row_size_sql(table)}) AS size"))
        )
        return cls(table, observation.get["size"] or 0, weight, traffic)

    @classmethod
    def per_part(
        cls,
        table: DataFrame,
        by: str,
        partitions: Sequence[str],
        weight: str | None = None,
    ) -> dict[str, "Lookup"]:
        """Partition ``table`` on the column ``by`` and build one lookup per listed partition in a single pass."""
        observation = Observation()
        row_bytes = _row_size_sql(table.drop(by))
        sizes = [
            F.expr(f"sum(if({by} = '{partition}', {row_bytes}, 0)) AS `{partition}`")
            for partition in partitions
        ]
        table = stage(table.observe(observation, *sizes), partition_by=[by])
        return {
            partition: cls(
                table.filter(f"{by} = '{partition}'").drop(by), size or 0, weight
            )
            for partition, size in observation.get.items()
        }

    def fits_broadcast(self) -> bool:
        """Return whether the table's size is within the session's ``spark.cartcast.maxBroadcastBytes``."""
        limit = self.table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        return self.size <= int(limit)


def count_lookup(
    rows: DataFrame, keys: Sequence[str], name: str, at_least: int = 1
) -> Lookup:
    """Build a lookup of row counts per key in the column ``name``, dropping counts below ``at_least``."""
    counts_df = rows.groupBy(*keys).agg(F.count("*").alias(name))
    return Lookup.of(counts_df.filter(f"{name} >= {at_least}"), weight=name)


def join_lookup(
    rows: DataFrame,
    lookup: Lookup,
    keys: Sequence[str],
    spread_by: Sequence[str] = ("row_seq",),
) -> DataFrame:
    """Left join ``rows`` to the lookup on ``keys``. The added columns are null for null or unmatched keys.

    The ``spread_by`` columns distinguish rows that share a hot key. Salts are hashed from them rather
    than generated randomly, so a retried task sends every row to the same partition.
    """
    if lookup.fits_broadcast():
        return _left_join(rows, F.broadcast(lookup.table), keys)
    return join_salted(
        rows,
        lookup,
        keys,
        spread_by,
        by_hash=len(rows.columns) > len(lookup.table.columns),
    )


def join_salted(
    rows: DataFrame,
    lookup: Lookup,
    keys: Sequence[str],
    spread_by: Sequence[str],
    by_hash: bool = False,
) -> DataFrame:
    """Left join like ``join_lookup``, but always with a salted shuffle, for a table that grows as fast as ``rows``.

    ``by_hash`` uses a shuffle hash join to avoid sorting, with enough partitions for each hash table to fit in memory.
    """
    hot_keys_df = F.broadcast(_find_hot_keys(rows, lookup, keys))
    row_hash_sql = f"xxhash64({', '.join(spread_by)})"
    # Null keys never match, so their rows can go to any partition.
    null_key_sql = " OR ".join(f"{key} IS NULL" for key in keys)
    row_salt = F.expr(
        f"if({null_key_sql}, {row_hash_sql}, pmod({row_hash_sql}, coalesce(_salts, 1)))"
    )
    exploded_salts = F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = _left_join(
            df.withColumn("_key_hash", _key_hash(keys)), hot_keys_df, ["_key_hash"]
        )
        return joined_df.withColumn("_salt", salt).drop("_key_hash", "_salts")

    log_df, lookup_df = add_salt(rows, row_salt), add_salt(lookup.table, exploded_salts)
    if by_hash and (
        num_partitions := math.ceil(lookup.size / _HASH_TABLE_BYTES)
    ) > _get_shuffle_partitions(rows):
        log_df, lookup_df = (
            df.repartition(num_partitions, *keys, "_salt") for df in (log_df, lookup_df)
        )
    return _left_join(
        log_df, lookup_df.hint("shuffle_hash" if by_hash else "merge"), [*keys, "_salt"]
    ).drop("_salt")


def build_key_lookup(keys_df: DataFrame, key: str) -> Lookup:
    """Build a lookup of the distinct ``key`` values, with the column ``listed`` set to true."""
    return Lookup.of(keys_df.select(key).distinct().withColumn("listed", F.lit(True)))


def anti_join(
    rows: DataFrame,
    keys_df: DataFrame,
    key: str,
    spread_by: Sequence[str] = ("row_seq",),
) -> DataFrame:
    """Remove the rows whose ``key`` occurs in ``keys_df``."""
    return (
        join_lookup(rows, build_key_lookup(keys_df, key), [key], spread_by)
        .filter("listed IS NULL")
        .drop("listed")
    )


def semi_join(
    rows: DataFrame,
    keys_df: DataFrame,
    key: str,
    spread_by: Sequence[str] = ("row_seq",),
) -> DataFrame:
    """Keep the rows whose ``key`` occurs in ``keys_df``."""
    return (
        join_lookup(rows, build_key_lookup(keys_df, key), [key], spread_by)
        .filter("listed")
        .drop("listed")
    )


def _left_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys``. Unlike a join by column names, this preserves the column order of ``rows``."""
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} = {alias}" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, "left").drop(
        *aliases.values()
    )


def _find_hot_keys(rows: DataFrame, lookup: Lookup, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key that fills more than one equal-sized slice of the log.

    The result takes under 16 bytes per slice, regardless of log size or key length.
    """
    num_slices = max(_MIN_SLICES, _SLICES_PER_TASK * _get_shuffle_partitions(rows))
    weighted_lookup = (
        lookup if lookup.weight else count_lookup(rows, keys, "_rows", at_least=2)
    )
    counts_df = (
        weighted_lookup.table
        if weighted_lookup.traffic is None
        else weighted_lookup.traffic
    )
    total_rows = counts_df.agg(F.sum(weighted_lookup.weight)).first()[0] or 1
    num_salts = F.ceil(
        F.col(weighted_lookup.weight) / max(total_rows / num_slices, 1.0)
    )
    hot_keys_df = counts_df.select(
        _key_hash(keys).alias("_key_hash"), num_salts.alias("_salts")
    ).filter("_salts > 1")
    salts_by_hash = dict(sorted(hot_keys_df.collect()))
    return literal_frame(
        rows.sparkSession, salts_by_hash.items(), "_key_hash bigint, _salts bigint"
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the join keys as strings, so that equal keys match even if one side uses a wider integer type."""
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))


def _row_size_sql(table: DataFrame) -> str:
    """Return a SQL expression that estimates a row's size in bytes in a join's hash table."""
    if nested_columns := [name for name, sql_type in table.dtypes if "<" in sql_type]:
        raise TypeError(f"cannot measure the nested columns {nested_columns}")
    variable_width_columns = [
        name for name, sql_type in table.dtypes if sql_type in ("string", "binary")
    ]
    fixed_bytes = _ROW_OVERHEAD_BYTES + 8 * (
        len(table.columns) + len(variable_width_columns)
    )
    return " + ".join(
        [
            f"{fixed_bytes}L",
            *(f"coalesce(octet_length({name}), 0)" for name in variable_width_columns),
        ]
    )
