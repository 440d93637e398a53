"""Tables that are updated incrementally from batches of late-arriving clicks.

Each batch has an id and is written as a single commit, so updates are idempotent: a failed run can be
retried, and reapplying a batch is a no-op. The first batch creates the table.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.days import DEFAULT_DAY_SPLIT, DaySplit
from cartcast.features.counts import DAILY_COUNTS, with_counts
from cartcast.features.stat_maps import ENTRY_KEY_COLUMNS, fit_maps, with_stat
from cartcast.functions.clock import DEFAULT_CALENDAR, LogCalendar
from cartcast.functions.rates import summed_counts
from cartcast.operators.duplicates import deduplicate_keep_first
from cartcast.operators.lookup import count_lookup, anti_join, join_lookup, semi_join
from cartcast.schema import LABELLED_LOG_SCHEMA, check_schema
from cartcast.session import run_concurrently
from cartcast.sources.scratch import checkpoint, scratch_space
from cartcast.sources.tables import Table


@dataclass(frozen=True)
class ClickStore:
    """Stores the first row received per click id, partitioned by day, with its batch id in ``source``."""

    spark: SparkSession
    path: str
    clock: LogCalendar = DEFAULT_CALENDAR

    @property
    def table(self) -> Table:
        """The table of stored clicks."""
        return Table(self.spark, self.path, partition_by=["day"])

    @scratch_space()
    def merge(self, batch_df: DataFrame, batch_id: str) -> "ClickStore":
        """Deduplicate the batch and insert clicks with new ids. Existing rows are never updated."""
        batch_df = check_schema(batch_df, LABELLED_LOG_SCHEMA, batch_id)
        if self.table.has_commit(batch_id):
            return self
        new_df = deduplicate_keep_first(batch_df)
        if self.table.exists():
            # Semi-join the stored ids to the batch first, so a small batch doesn't shuffle them.
            existing_ids_df = semi_join(
                self.table.read().select("instance_id", "row_seq"),
                batch_df,
                "instance_id",
            )
            new_df = anti_join(new_df, existing_ids_df, "instance_id")
        self.table.append(
            new_df.select(F.lit(batch_id).alias("source"), self.clock.day(), "*"),
            batch_id,
        )
        return self


@dataclass(frozen=True)
class StatMapStore:
    """Maintains the five stat maps incrementally from their stored counts, without rereading old clicks."""

    spark: SparkSession
    path: str
    days: DaySplit = DEFAULT_DAY_SPLIT

    @property
    def table(self) -> Table:
        """The table of stat map entries, each with its ``status`` from the latest batch."""
        return Table(self.spark, self.path)

    def add(self, batch_df: DataFrame, batch_id: str) -> "StatMapStore":
        """Merge the batch's counts into the stat maps, without deduplicating its rows."""
        if self.table.has_commit(batch_id):
            return self
        entries_df = fit_maps(batch_df, self.days).withColumn("added", F.col("clicks"))
        if self.table.exists():
            entries_df = entries_df.unionByName(
                self.table.read(), allowMissingColumns=True
            )
        merged_df = entries_df.groupBy(*ENTRY_KEY_COLUMNS).agg(
            *summed_counts(), F.sum("added").alias("added")
        )
        status = "CASE WHEN added IS NULL THEN 'unchanged' WHEN added = clicks THEN 'inserted' ELSE 'updated' END"
        self.table.replace(
            with_stat(merged_df).withColumn("status", F.expr(status)).drop("added"),
            batch_id,
        )
        return self


@dataclass(frozen=True)
class DailyCountStore:
    """Stores each click's user_count and item_count. A batch rewrites only the affected clicks."""

    spark: SparkSession
    path: str
    clock: LogCalendar = DEFAULT_CALENDAR

    @property
    def table(self) -> Table:
        """The table of counts, keyed by source and row_seq, with the previous values in ``old_*``."""
        return Table(self.spark, self.path, partition_by=["day"])

    @scratch_space()
    def add(self, batch_df: DataFrame, batch_id: str) -> "DailyCountStore":
        """Upsert the batch's clicks and any stored clicks with the same user or item on the same day."""
        if self.table.has_commit(batch_id):
            return self
        late_df = batch_df.select(
            F.lit(batch_id).alias("source"),
            "row_seq",
            self.clock.day(),
            "user_id",
            "item_id",
        )
        late_df = late_df.withColumns(
            {f"old_{name}": F.expr("bigint(NULL)") for name in DAILY_COUNTS}
        )
        if self.table.exists():
            self.table.upsert(self._recount(late_df), ["source", "row_seq"], batch_id)
        else:
            self.table.append(with_counts(late_df), batch_id)
        return self

    def _recount(self, late_df: DataFrame) -> DataFrame:
        day_range = late_df.agg(F.min("day"), F.max("day")).first()
        stored_df = with_late_click_counts(
            self.table.read().filter(F.col("day").between(*day_range)), late_df
        )
        affected_df = checkpoint(
            stored_df.filter(" OR ".join(f"added_{name} > 0" for name in DAILY_COUNTS))
            .withColumns({f"old_{name}": F.col(name) for name in DAILY_COUNTS})
            .withColumns(
                {
                    name: F.expr(f"{name} + coalesce(added_{name}, 0)")
                    for name in DAILY_COUNTS
                }
            )
            .select(*late_df.columns, *DAILY_COUNTS)
        )
        # affected_df has every stored click that shares a key with a late one, so the late clicks' counts are complete.
        recounted_df = with_counts(late_df.union(affected_df.select(*late_df.columns)))
        return affected_df.unionByName(recounted_df.filter("old_user_count IS NULL"))


def with_late_click_counts(stored_df: DataFrame, late_df: DataFrame) -> DataFrame:
    """Add ``added_user_count`` and ``added_item_count``: the number of late clicks with the same key, or null if none.

    The stored clicks are the side being shuffled, so salting uses their key counts rather than the batch's.
    """
    jobs = [
        partial(count_lookup, late_df, keys, f"added_{name}")
        for name, keys in DAILY_COUNTS.items()
    ]
    joined_df = stored_df
    for (name, keys), lookup in zip(
        DAILY_COUNTS.items(), run_concurrently(late_df.sparkSession, *jobs), strict=True
    ):
        key_counts_df = stored_df.filter(f"{name} > 1").select(*keys, name).distinct()
        joined_df = join_lookup(
            joined_df, replace(lookup, weight=name, traffic=key_counts_df), keys
        )
    return joined_df
